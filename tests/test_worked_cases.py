"""Small hand-computed test cases, mainly covering known quirks and the options that disable them."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, make_source_df
from tillhouse.periods import Period
from tillhouse.plans import balances, discounts, movements
from tillhouse.plans.balances import RestatementRules
from tillhouse.plans.discounts import AllocationRules
from tillhouse.plans.loads import LOAD_RULES, IDEMPOTENT_MOVEMENT_RULE
from tillhouse.plans.prices import STOCKED_ITEM_KEY
from tillhouse.plans.sales import (
    SalesInputs,
    SalesSettings,
    build_sales_report,
    backfill_sales_report,
)
from tillhouse.plans.stock import StockInputs, StockSettings, build_stock_on_hand_report
from tillhouse.schemas import MOVEMENT_LINES

AS_OF = date(2021, 3, 17)
ITEM = {"company": "1", "item_number": "7"}
STORES = [{"store_code": "1021", "shop_no": " S1 ", "active": 1}]
ITEM_MASTER = [
    {
        **ITEM,
        "record_type": "product",
        "business_area": "10",
        "specification1": "coat",
        "dimension_x": "red",
    },
    {**ITEM, "record_type": "barcode", "alias_number": "old", "create_date": 20200101},
    {**ITEM, "record_type": "barcode", "alias_number": "new", "create_date": 20210101},
    {**ITEM, "record_type": "location", "warehouse": "1021"},
]


def sold(item, quantity, amount, **overrides):
    invoice = {
        "is_return": False,
        "company": "1",
        "warehouse": "1021",
        "create_date": 20210310,
        "invoice_number": 5,
    }
    line = {
        "invoice_type": 31,
        "item_number": item,
        "invoice_quantity": quantity,
        "local_amount": amount,
    }
    return invoice | line | overrides


def discount(amount):
    return sold(None, 0, amount, invoice_type=35)


def price(warehouse, amount, campaign="N", valid_from=20210301):
    version = {
        "sales_price": amount,
        "sales_campaign": campaign,
        "valid_from": valid_from,
    }
    return {**ITEM, "entitycode1": warehouse, **version}


def moved(direction, quantity, value, day, **overrides):
    line = {
        "mblnr": "4000000001",
        "mjahr": "2021",
        "matnr": "007",
        "werks": "1021",
        "bwart": "601",
    }
    return {
        **line,
        "shkzg": direction,
        "menge": quantity,
        "dmbtr": value,
        "hsdat": f"{day}.2021",
    } | overrides


def balance(quantity, value, month="01"):
    return {
        "matnr": "007",
        "bwkey": "1021",
        "lfgja": "2021",
        "lfmon": month,
        "lbkum": quantity,
        "salk3": value,
    }


TWO_DISCOUNTS = [sold("A", 1, 1100), discount(110), discount(220)]
EQUAL_DISCOUNTS = [sold("A", 1, 1100), discount(110), discount(110)]
TWO_SCANS = [sold("A", 1, 1100), sold("A", 2, 2200)]
SHARED_NUMBER = [
    sold("A", 1, 1100),
    discount(110),
    sold("B", 1, 2200, warehouse="1029"),
]


@pytest.mark.parametrize(
    ("lines", "rules", "expected"),
    [
        (
            [sold("A", 2, 2200), sold("B", 1, 1100), discount(330)],
            AllocationRules(),
            [("A", 2, 900), ("B", 1, 900)],
        ),
        (TWO_DISCOUNTS, AllocationRules(), [("A", 1, 900), ("A", 1, 800)]),
        (TWO_DISCOUNTS, AllocationRules(sum_discounts=True), [("A", 1, 700)]),
        (EQUAL_DISCOUNTS, AllocationRules(), [("A", 2, 1800)]),
        (EQUAL_DISCOUNTS, AllocationRules(sum_discounts=True), [("A", 1, 800)]),
        (TWO_SCANS, AllocationRules(), [("A", 3, 2000)]),
        (TWO_SCANS, AllocationRules(weighted=True), [("A", 3, 1000)]),
        (
            SHARED_NUMBER,
            AllocationRules(),
            [("A", 1, 900), ("A", 1, 950), ("B", 1, 2000), ("B", 1, 2000)],
        ),
        (
            SHARED_NUMBER,
            AllocationRules(total_per_warehouse=True),
            [("A", 1, 900), ("B", 1, 2000)],
        ),
        (
            [sold("A", 0, 1100), sold("B", 1, 500, lot_number="L1")],
            AllocationRules(),
            [("A", 0, None)],
        ),
    ],
)
def test_discount_allocation(spark, lines, rules, expected):
    allocated_df = discounts.allocate_discounts(
        make_source_df(spark, "pos_lines", lines), rules
    )
    assert to_multiset(
        allocated_df, "item_number", "quantity", "unit_net_price"
    ) == to_multiset(expected)


def test_unpriceable_lines_are_reported(spark):
    offsetting_lines = [
        sold("C", 1, 500, invoice_number=6),
        sold("C", -1, -500, invoice_number=6),
    ]
    unpriceable_df = discounts.unpriceable_lines(
        make_source_df(
            spark, "pos_lines", [sold("A", 0, 9), sold("B", 1, 9), *offsetting_lines]
        )
    )
    assert to_multiset(unpriceable_df, "item_number", "problem") == to_multiset(
        [("A", "zero_quantity"), *[("C", "zero_total")] * 2]
    )


def make_sales_inputs(spark, prices):
    bill = {"vbeln": "B1", "matnr": "0007", "werks": "1021"}
    billing_lines = [
        bill | {"prsdt": "9.3.2021", "wavwr": "1"},
        bill | {"prsdt": "10.3.2021", "wavwr": "8.00"},
    ]
    pos_lines = [
        sold("7", 2, 2200),
        sold("7", 1, 550, is_return=True, invoice_number=6),
        sold("8", 1, 9),
    ]
    return SalesInputs(
        make_source_df(spark, "pos_lines", pos_lines),
        make_source_df(spark, "item_master", ITEM_MASTER),
        make_source_df(spark, "price_list", prices),
        make_source_df(spark, "stores", STORES),
        make_source_df(
            spark,
            "billing_headers",
            [{"vbeln": "B1", "xblnr": "5", "fkdat": "10.03.2021"}],
        ),
        make_source_df(spark, "billing_lines", billing_lines),
    )


def test_sales_report_uses_total_line_cost_and_negates_return_quantity(spark):
    report = build_sales_report(
        make_sales_inputs(
            spark, [price("1021", 1000), price("1021", 5, valid_from=20210315)]
        ),
        AS_OF,
    )
    common_fields = ("Vietnam", "2021/03/10", "S1", "coat", "red", None, "new")
    assert to_multiset(report) == to_multiset(
        [
            (*common_fields, 2, 800, 909, 1000, "", 5, ""),
            (*common_fields, -1, None, 909, 500, "", 6, ""),
        ]
    )


def test_backfill_keeps_sales_without_cost_and_deduplicates_rows(spark):
    inputs = make_sales_inputs(
        spark, [price("1021", 1000), price("1021", 1000), price(None, 5)]
    )
    null_key_lines = [
        sold("7", 1, 9, **{"invoice_number": 7, key: None})
        for key in ("invoice_number", *STOCKED_ITEM_KEY)
    ]
    pos_lines = [
        sold("7", 1, 1100),
        sold("7", 1, 1100, create_date=20210303),
        *null_key_lines,
    ]
    inputs = replace(
        inputs,
        pos_lines=make_source_df(spark, "pos_lines", pos_lines),
        stores=make_source_df(spark, "stores", STORES * 2),
        billing_lines=inputs.billing_lines.union(inputs.billing_lines),
    )
    assert to_multiset(
        backfill_sales_report(inputs, AS_OF),
        "week_start",
        "date",
        "unit_cost",
        "tran_no",
    ) == to_multiset(
        [
            (date(2021, 3, 1), "2021/03/03", None, 5),
            (date(2021, 3, 8), "2021/03/10", 800, 5),
        ]
    )


def test_older_campaign_price_overrides_newer_regular_price_and_settings_apply(spark):
    inputs = make_sales_inputs(
        spark, [price("1021", 1000), price("1021", 700, "C", 20200101)]
    )
    report = build_sales_report(
        inputs, AS_OF, SalesSettings(country="Laos", vat=Decimal("1.25"))
    )
    assert to_multiset(report, "country", "gross_price", "net_price") == to_multiset(
        [("Laos", 700, 880), ("Laos", 700, 440)]
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (StockSettings(), [(12, 108, 1000), (12, 108, 2000)]),
        (StockSettings(single_fallback=True), [(12, 108, 1000)]),
        (StockSettings(single_fallback=True, exclude_prefix="5"), [(7, 100, 1000)]),
        (
            StockSettings(
                single_fallback=True, moved_in=Period.parse("2021-03-01", "2021-03-17")
            ),
            [(21, 105, 1000)],
        ),
    ],
)
def test_stock_on_hand_uses_fallback_when_warehouse_price_is_missing(
    spark, settings, expected
):
    lines = [
        moved("S", "5", "600", "2.3", mblnr="5000000001"),
        moved("H", "3", "300", "14.3"),
        moved("S", "9", "900", "15.3"),
        moved("S", "50", "5000", "3.3", bwart="101"),
    ]
    inputs = StockInputs(
        make_source_df(spark, "movement_lines", lines),
        make_source_df(spark, "stock_balances", [balance("10", "1,000")]),
        make_source_df(spark, "stores", STORES),
        make_source_df(spark, "item_master", ITEM_MASTER),
        make_source_df(spark, "price_list", [price("1", 1100), price("2", 2200)]),
    )
    report = build_stock_on_hand_report(inputs, AS_OF, settings)
    assert to_multiset(
        report, "on_hand_qty", "unit_landed_cost", "unit_net_price"
    ) == to_multiset(expected)


BALANCE_COLUMNS = ("lbkum", "salk3", "lfmon")


@pytest.mark.parametrize(("signed_opening", "value"), [(False, "1200"), (True, "-800")])
def test_roll_forward_adds_only_later_closed_months_and_is_idempotent(
    spark, signed_opening, value
):
    lines = [
        moved("S", "2", "200", "28.2"),
        moved("S", "7", "700", "31.1"),
        moved("S", "9", "900", "1.3"),
    ]
    balances_df = make_source_df(
        spark,
        "stock_balances",
        [balance("10", "1,000-"), balance("3", "30") | {"matnr": "7"}],
    )
    for _ in range(2):
        balances_df = balances.roll_balances_forward(
            balances_df,
            make_source_df(spark, "movement_lines", lines),
            AS_OF,
            signed_opening=signed_opening,
        )
        assert to_multiset(balances_df, *BALANCE_COLUMNS) == to_multiset(
            [("12", value, "2"), ("3", "30", "01")]
        )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (RestatementRules(), ("4", "400", "2")),
        (RestatementRules(dedupe=True), ("2", "200", "2")),
        (RestatementRules(include_month_end=True), ("9", "900", "2")),
        (RestatementRules(accumulate=True), ("14", "1400", "2")),
    ],
)
def test_restatement_upserts_balances(spark, rules, expected):
    lines = [
        *[moved("S", "2", "200", "10.2")] * 2,
        moved("S", "5", "500", "28.2"),
        moved("S", "8", "8", "1.2", xauto="X"),
    ]
    batch_df = make_source_df(
        spark, "movement_lines", [*lines, moved("H", "2", "200", "10.1", matnr="008")]
    )
    restated_df = balances.restate_balances(
        make_source_df(spark, "stock_balances", [balance("10", "1000")]),
        batch_df,
        AS_OF,
        rules,
    )
    assert to_multiset(restated_df, *BALANCE_COLUMNS) == to_multiset(
        [expected, ("-2", "-200", "1")]
    )


def test_reused_document_number_overwrites_prior_year_unless_year_is_in_merge_key(
    spark,
):
    history_df, batch_df = (
        make_source_df(
            spark, "movement_lines", [moved("S", "1", "1", "1.1", mjahr=year)]
        )
        for year in ("2020", "2021")
    )
    assert to_multiset(
        LOAD_RULES[MOVEMENT_LINES].merge(history_df, batch_df), "mjahr"
    ) == to_multiset([("2021",)])
    assert to_multiset(
        IDEMPOTENT_MOVEMENT_RULE.merge(history_df, batch_df), "mjahr"
    ) == to_multiset([("2020",), ("2021",)])


def test_null_date_from_latest_header_propagates_and_cleaning_drops_the_line(spark):
    document = {"mblnr": "4000000001", "mjahr": "2021"}
    dates = [("9.1.2021", "9.1.2021"), ("10.1.2021", None), ("99.1.2021", "1.1.2021")]
    headers = make_source_df(
        spark,
        "movement_headers",
        [
            document | {"budat": posting_date, "bldat": document_date}
            for posting_date, document_date in dates
        ],
    )
    lines = make_source_df(
        spark, "movement_lines", [moved("S", "1", "1", "1.1", vfdat="1.1.2021")]
    )
    assert to_multiset(
        movements.join_header_dates(lines, headers), "hsdat", "vfdat"
    ) == to_multiset([("10.1.2021", None)])
    assert movements.clean_staged_movements(lines, headers).isEmpty()
