"""Delivered price files: each field counts on its own, and all files below a folder are read."""

from __future__ import annotations

import pytest

from citylens.sources.tables import scan_prices

# Made-up lines with the faults that deliveries have.
LINES = {
    "1;2;3.50": (1, 2, 3.5),
    "\ufeff1;2;4": (1, 2, 4.0),
    '"1";"2";"5"': (1, 2, 5.0),
    "1;2;6;more;fields": (1, 2, 6.0),
    "+1;-2; -7e1 ": (1, -2, -70.0),
    "1;2": (1, 2, None),
    "1;2;12,50": (1, 2, None),
    "1;2;NaN": (1, 2, None),
    "1;2;8d": (1, 2, None),
    "1;2;0x1p3": (1, 2, None),
    " 1;2;9": (None, 2, 9.0),
    "99999999999999999999;2;10": (None, 2, 10.0),
    "city_id;product_id;price": (None, None, None),
    ";2;11": (None, 2, 11.0),
    "1;2\x00;12": (1, None, 12.0),
    "1;2;1e39": (1, 2, 1e39),
}


@pytest.mark.parametrize("folders", [("",), ("a", "b/c")])
def test_fields_of_price_lines(spark, tmp_path, folders):
    for folder in folders:
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "prices.csv").write_text("\n".join(LINES), encoding="utf-8")
    got = [tuple(r) for r in scan_prices(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted([*LINES.values()] * len(folders), key=repr)
