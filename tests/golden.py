"""A small hand-worked dataset in the delivered text formats, with its expected reports.

The rows are made up for the tests.  They exercise the awkward rules: an
unpriced and a repeated watchlist id, an empty and a malformed price, a price
equal to the mean, cities without users or without a crosswalk row, a city
without a name, unknown genders, a birth before 1970, ties at both price bounds
and a product without a name.
"""

WATCHLIST = "10\n11\n99\n10"

CITY = "Alpha;1\nBeta;2\nGamma;3\nDelta;4\nEpsilon;5\nЖук;6"

PRODUCT = "bread;10\nmilk;11\nsalt;12\ntea;13\ncoat;14"

CROSSWALK = "101\t1\n102\t2\n103\t3\n104\t4\n106\t6\n107\t7"

PRICE = """1;10;10.00
2;10;20.00
3;10;12.00
4;10;30.00
5;10;11.00
6;10;13.00
7;10;9.00
1;11;50.00
2;11;40.00
4;11;45.00
3;11;
1;12;10.00
1;13;50.00
2;14;999.99
2;15;0.50
4;12;1.00
6;12;12,5"""

USERS = """1\t0\t8341\t1\t10000000001\t101\t1
2\t0\t8158\t1\t10000000001\t101\t1
3\t0\t8159\t2\t10000000001\t101\t1
4\t0\t\t0\t10000000001\t101\t1
5\t0\t-2609\t2\t10000000001\t102\t1
6\t0\t1041\t2\t10000000001\t102\t1
7\t0\t4691\t1\t10000000001\t106\t1
8\t0\t4691\t2\t10000000001\t106\t1
9\t0\t4691\t\t10000000001\t106\t1
10\t0\t2866\t1\t10000000001\t107\t1
11\t0\t11991\t1\t10000000001\t104\t1
12\t0\t11991\t2\t10000000001\t999\t1"""

FILES = {"products_for_stat": WATCHLIST, "city": CITY, "product": PRODUCT,
         "rs_city": CROSSWALK, "price": PRICE, "demography": USERS}

EXPECTED_PRICE_STAT = {(10, 9.0, 30.0, 15.0), (11, 40.0, 50.0, 45.0), (99, None, None, None)}

EXPECTED_OK_DEM = [
    ("Alpha", 4, 30.33, 2, 1, 0.5, 0.25),
    ("Жук", 3, 40.0, 1, 1, 0.33, 0.33),
    ("Beta", 2, 55.0, 0, 2, 0.0, 1.0),
    ("Epsilon", 1, None, 0, 0, 0.0, 0.0),
    ("Gamma", 1, None, 0, 0, 0.0, 0.0),
    (None, 0, 45.0, 1, 0, None, None),
]

EXPECTED_PRODUCT_STAT = sorted([
    ("Alpha", "bread", "milk", 40.0),
    ("Alpha", "bread", "tea", 40.0),
    ("Alpha", "salt", "milk", 40.0),
    ("Alpha", "salt", "tea", 40.0),
    ("Beta", None, "coat", 999.49),
], key=repr)
