"""Reports by delivery month: months stand alone, finished ones are kept, and a chosen one can be run again."""

from __future__ import annotations

import datetime as dt

from citylens.plans.backfill import monthly_reports
from citylens.sources.schemas import SCHEMAS

JANUARY, FEBRUARY = dt.date(2022, 1, 1), dt.date(2022, 2, 1)


def profile(**fields) -> str:
    return "\t".join(str(fields.get(f.name, "")) for f in SCHEMAS["demography"].fields)


def test_months_are_kept_and_rerun_by_themselves(spark, tmp_path):
    # Made-up deliveries; the user of Beta registers in February, one of no date never counts.
    texts = {
        "products_for_stat": "1\n", "city": "Alpha;10\nBeta;20\nGamma;30\n", "product": "milk;1\nbread;2\n",
        "rs_city": "110\t10\n120\t20\n130\t30\n",
        "demography": "\n".join([
            profile(user_id=1, city_id=110, gender=1, birth_date=0, create_date=1_600_000_000_000),
            profile(user_id=2, city_id=120, gender=2, birth_date=7000, create_date=1_643_700_000_000),
            profile(user_id=3, city_id=110, gender=2, birth_date=-9000)]),
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    prices = tmp_path / "price"
    (prices / "late").mkdir(parents=True)
    (prices / "rs_price_20220105.csv").write_text("10;1;5\n10;2;7\n30;1;9\n")
    (prices / "late" / "rs_price_20220228_b.csv").write_text("20;1;1\n20;2;4\n30;1;9\n")
    (prices / "undated.csv").write_text("10;1;0.5\n")
    paths = {name: str(tmp_path / name) for name in [*texts, "price"]}

    def run(**options):
        rows = monthly_reports(spark, paths, str(tmp_path / "out"), **options).collect()
        return {(r.month, r.city_name, r.cheapest_product_name, r.most_expensive_product_name, r.price_difference) for r in rows}

    first = {(JANUARY, "Alpha", "milk", "bread", 2.0), (FEBRUARY, "Beta", "milk", "bread", 3.0)}
    assert run() == first
    users = spark.read.option("header", True).option("sep", ";").csv(str(tmp_path / "out" / "2022-01" / "ok_dem")).first()
    assert users.user_cnt == "1"
    (prices / "rs_price_20220131.csv").write_text("10;2;8\n")
    assert run() == first
    assert run(rerun=[JANUARY]) == {(JANUARY, "Alpha", "milk", "bread", 3.0), (FEBRUARY, "Beta", "milk", "bread", 3.0)}
