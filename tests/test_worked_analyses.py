"""Tests for ledgers, reconciliations and audits on small tables with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import to_multiset, extract_lines, write_tables
from tillhouse.queries import get_entry_points, reports

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return to_multiset(
            get_entry_points()[name](spark, write_tables(tmp_path / name, **tables)),
            *columns,
        )

    return run_query


def moved(day, quantity, value=0, **overrides):
    measures = {
        "shkzg": "H" if quantity < 0 else "S",
        "menge": str(abs(quantity)),
        "dmbtr": str(value),
    }
    return {
        "matnr": "007",
        "werks": "1",
        "hsdat": day,
        "delivery": 0,
        **measures,
        **overrides,
    }


def balance(month, quantity, value, item="7"):
    return {
        "matnr": item,
        "bwkey": "1",
        "lfgja": "2024",
        "lfmon": month,
        "lbkum": str(quantity),
        "salk3": str(value),
    }


def till(day, quantity, amount, **overrides):
    invoice = {
        "is_return": False,
        "company": "c",
        "warehouse": "1",
        "create_date": day,
        "invoice_number": 5,
    }
    line = {
        "item_number": "7",
        "invoice_type": 31,
        "invoice_quantity": quantity,
        "local_amount": amount,
    }
    return invoice | line | overrides


def product(item, style):
    record = {"record_type": "product", "business_area": "10", "specification1": style}
    return {"company": "c", "item_number": item, **record}


def history(columns, *rows):
    return [{"delivery": 0} | dict(zip(columns.split(), row)) for row in rows]


STOCK = {
    "stock_balances": [
        balance("1", 4, 40),
        balance("01", 6, 60, "07"),
        balance("13", 99, 99),
        balance("1", 2, 2, "8"),
    ],
    "movement_lines": [
        moved("31.1.2024", 50),
        moved("3.2.2024", 10, 300),
        *[moved("4.2.2024", 5, 250)] * 2,
        moved("4.2.2024", -8),
        moved("6.3.2024", 3, 90),
        moved("20.3.2024", 50),
        moved("00.00.0000", 50),
        moved("1.1.2020", -2, 9, matnr="9"),
    ],
}


def test_ledger_covers_days_after_opening_month_through_yesterday(run):
    daily_rows = [
        ("7", date(2024, 2, 3), 10, 0, 20, 400),
        ("7", date(2024, 2, 4), 10, 8, 22, 900),
        ("7", date(2024, 3, 6), 3, 0, 25, 990),
        ("9", date(2020, 1, 1), 0, 2, -2, -9),
    ]
    assert run("daily_stock_ledger", **STOCK) == to_multiset(
        (item, "1", *rest) for item, *rest in daily_rows
    )


def test_ageing_assigns_days_14_45_and_46_to_separate_buckets(run):
    assert run("stock_ageing", **STOCK) == to_multiset(
        [("7", "1", 25, 3, 10, 10, 2), ("8", "1", 2, 0, 0, 0, 2)]
    )


def test_issues_are_costed_after_same_day_receipts(run):
    assert run("moving_average_cost", **STOCK) == to_multiset(
        [("7", "1", 25, 30, 240), ("9", "1", -2, 0, 0)]
    )


def test_posting_reconciliation_is_limited_to_posting_date_range(run):
    postings = ["MATNR\tBWKEY\tBUDAT\tMENGE\tDMBTR"]
    postings += ["7\t1\t1.1.2024\t1\t5", "7\t1\t1.2.2024\t1\t5", "8\t1\t1.2.2024\t2\t6"]
    lines = [
        moved("1.1.2024", 1, 5),
        moved("1.2.2024", 1, 6),
        moved("1.1.2024", -3, matnr="9"),
        moved("2.2.2024", 1),
    ]
    assert run(
        "posting_reconciliation",
        movement_lines=lines,
        extract_lines=extract_lines({"bsim": postings}),
    ) == to_multiset(
        [
            ("7", "1", FEB, 1, 6, 1, 5, "differs"),
            ("8", "1", FEB, None, None, 2, 6, "postings_only"),
            ("9", "1", JAN, -3, 0, None, None, "movements_only"),
        ]
    )


def test_quantity_mismatch_takes_precedence_over_value_mismatch(run):
    valuations = [
        "MATNR\tBWKEY\tLFGJA\tLFMON\tLBKUM\tSALK3",
        *(f"0{item}\t1\t2024\t01\t2\t10" for item in "1235"),
    ]
    balances = [
        *[balance("1", 1, 5, "1")] * 2,
        balance("1", 3, 11, "2"),
        balance("1", 2, 11, "3"),
        balance("1", 0, 0, "4"),
    ]
    tables = {
        "stock_balances": balances,
        "extract_lines": extract_lines({"mbewh": valuations}),
    }
    findings = zip(
        "1234", ["equal", "quantity_differs", "value_differs", "no_valuation"]
    )
    assert run(
        "valuation_reconciliation", "item_number", "finding", **tables
    ) == to_multiset(findings)


def test_cancelled_bills_are_not_matched_to_pos_lines(run):
    tables = {
        "pos_lines": [
            till(20240301, 1, 9, item_number=item) for item in ("7", "7", "8", "9")
        ],
        "billing_headers": history(
            "vbeln xblnr fksto", ("a", "5", "x"), ("a", "5", None), ("b", "5", "X")
        ),
        "billing_lines": history(
            "vbeln matnr werks fkimg", *("a712", "a813", "b911", "a614")
        ),
    }
    expected = [
        ("8", 1, 3, "differs"),
        ("9", 1, None, "till_only"),
        ("6", None, 4, "bill_only"),
    ]
    assert run("till_billing_reconciliation", **tables) == to_multiset(
        ("5", item, "1", *rest) for item, *rest in expected
    )


def test_margins_are_net_of_returns_with_null_rate_for_zero_revenue(run):
    lines = history(
        "vbeln matnr prsdt fkimg netwr wavwr shkzg",
        ("no header", "07", "29.2.2024", "3", "300", "200", None),
        ("a", "7", "1.2.2024", "1", "100", "50", "X"),
        ("cancelled", "7", "1.2.2024", "9", "900", "900", None),
        ("a", "8", "1.3.2024", "1", "*****", "5", "x"),
        ("a", "7", "30.2.2024", "9", "900", "900", None),
    )
    headers = history("vbeln fksto", ("a", None), ("a", None), ("cancelled", "X"))
    margins = run(
        "style_margins",
        billing_lines=lines,
        billing_headers=headers,
        item_master=[product("7", "coat")],
    )
    assert margins == to_multiset(
        [("coat", FEB, 2, 200, 150, 50, 0.25), (None, MAR, 1, 0, 5, -5, None)]
    )


def test_sales_rollup_weeks_start_on_monday(run):
    lines = [
        till(20240303, 1, 100),
        till(20240303, 1, 10, invoice_type=35),
        till(20240230, 1, 999),
    ]
    lines += [
        till(20240304, 1, 30, is_return=True),
        till(20240304, 1, 5, is_return=True, invoice_type=35),
    ]
    weeks = [
        (date(2024, 2, 26), 100, 10, 0, 90, 1, 0),
        (date(2024, 3, 4), 0, 0, 25, -25, 0, 1),
    ]
    totals = [
        (*key, None, 100, 10, 25, 65, 1, 1)
        for key in [(2, "c", "1"), (1, "c", None), (0, None, None)]
    ]
    assert run("sales_rollup", pos_lines=lines) == to_multiset(
        [*((3, "c", "1", *week) for week in weeks), *totals]
    )


def test_price_timeline_skips_overridden_and_unchanged_versions(run):
    versions = [
        ("N", 1, 10),
        ("N", 2, 10),
        ("Z", 3, 1),
        ("N", 4, 12),
        ("N", 4, 11),
        (None, 5, None),
        ("A", None, 3),
    ]
    prices = [
        dict(zip(["sales_campaign", "valid_from", "sales_price"], version))
        for version in versions
    ]
    intervals = run(
        "price_timeline",
        "from_key",
        "until_key",
        "sales_campaign",
        "sales_price",
        price_list=prices,
    )
    assert intervals == to_multiset(
        [(1, 4, "N", 10), (4, 5, "N", 11), (5, None, None, None)]
    )


def test_elasticity_uses_only_within_item_variation(run):
    weekly_sales = {
        "7": [(8, 80), (2, 40)],
        "8": [(40, 4000), (10, 2000)],
        "9": [(1, 5), (3, 15)],
    }
    days = 20240303, 20240304
    lines = [
        till(day, *sale, item_number=item)
        for item in weekly_sales
        for day, sale in zip(days, weekly_sales[item])
    ]
    item_master = [product("7", "coat"), product("8", "coat"), product("9", "hat")]
    elasticities = run("price_elasticity", pos_lines=lines, item_master=item_master)
    assert elasticities == to_multiset([("coat", 4, 2, -2), ("hat", 2, 1, None)])


def test_superseded_lines_are_classified_by_first_matching_rule(run):
    outcomes = {
        ("2023", "1"): "other_year",
        ("2024", "3"): "dropped",
        ("2024", "1"): "same",
        ("2024", None): "changed",
    }
    lines = [
        moved(None, 1, mblnr="d", mjahr=year, zeile=line) for year, line in outcomes
    ] + [moved(None, 1)]
    staged = [("1", 1), ("1", 2), (None, 2)]
    lines += [
        moved(None, quantity, mblnr="d", mjahr="2024", zeile=line, delivery=1)
        for line, quantity in staged
    ]
    actual = run(
        "superseded_movements",
        "mjahr",
        "zeile",
        "fate",
        movement_lines=[*lines, moved(None, 1, delivery=1)],
    )
    assert actual == to_multiset((*key, outcome) for key, outcome in outcomes.items())


def test_shrinkage_is_net_of_reversals_and_gains(run):
    movements = [
        ("601", -1, 500),
        ("651", 1, 100),
        ("551", -1, 50),
        ("552", 1, 10),
        ("702", -1, 70),
        ("701", 1, 10),
    ]
    lines = [
        moved("29.2.2024", *measures, bwart=movement_type)
        for movement_type, *measures in [*movements, ("101", 1, 999)]
    ]
    actual = run(
        "stock_shrinkage",
        movement_lines=[*lines, moved("1.3.2024", -1, 5, bwart="551")],
    )
    assert actual == to_multiset(
        [("1", FEB, 400, 40, 60, 0.25), ("1", MAR, 0, 5, 0, None)]
    )


def test_range_load_losses_include_only_bills_with_no_remaining_rows(run):
    retained = [
        ("early", "31.1.2024"),
        ("undated", None),
        ("both", "5.2.2024"),
        ("both", "2.3.2024"),
        ("back", "5.2.2024"),
    ]
    bills = history(
        "vbeln fkdat netwr",
        *retained,
        ("lost", "1.2.2024", "7"),
        ("lost", "1.3.2024", "9"),
    )
    bills += history(
        "vbeln fkdat delivery", ("back", "1.2.2024", 1), ("new", "1.3.2024", 2)
    )
    assert run("range_load_losses", billing_headers=bills) == to_multiset(
        [("lost", MAR, 2, 9)]
    )


def test_replacement_chains_resolve_to_root_or_null_for_cycles(run):
    bills = history("vbeln sfakn", "ba", "cb", "cz", "xy", "yx", ("plain", None))
    chains = [("b", "a", 1), ("c", "a", 2), ("x", None, None), ("y", None, None)]
    assert run("bill_replacement_chains", billing_headers=bills) == to_multiset(chains)


def test_header_dates_conflict_only_when_parsed_dates_differ(run):
    dates = [
        ("a", "1.2.2024"),
        ("a", "01.02.2024"),
        ("b", "1.2.2024"),
        ("b", "1.3.2024"),
    ]
    dates += [("c", "00.00.0000"), ("e", None)]
    tables = {
        "movement_headers": history(
            "mjahr mblnr budat", *(("2024", *header) for header in dates)
        ),
        "movement_lines": history(
            "mjahr mblnr", *(("2024", doc_number) for doc_number in "abcd")
        ),
    }
    findings = zip("bcd", ["dates_differ", "undated", "no_header"])
    assert run(
        "movement_header_conflicts", "mblnr", "finding", **tables
    ) == to_multiset(findings)


def test_weekly_report_matches_backfill_across_month_boundary(spark, tmp_path):
    item = {"company": "c", "item_number": "7"}
    data_dir = write_tables(
        tmp_path,
        pos_lines=[till(day, 1, 110) for day in (20240229, 20240230, 20240301)],
        item_master=[
            product("7", "coat"),
            item | {"record_type": "location", "warehouse": "1"},
        ],
        price_list=[
            item | {"entitycode1": "1", "valid_from": 20240101, "sales_price": 110}
        ],
        stores=[{"store_code": "1", "shop_no": "S", "active": 1}],
    )
    weekly_df = reports.weekly_sales_report(spark, data_dir, date(2024, 3, 4))
    assert to_multiset(weekly_df, "date") == to_multiset(
        [("2024/02/29",), ("2024/03/01",)]
    )
    assert to_multiset(weekly_df) == to_multiset(
        reports.sales_report_backfill(spark, data_dir, date(2024, 3, 4)).drop(
            "week_start"
        )
    )
