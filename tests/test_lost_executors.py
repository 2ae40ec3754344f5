"""Queries that number, shard or sample rows stay correct when shuffle output is lost and stages are retried."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import (
    exports,
    exports_sql,
    master_data,
    master_data_sql,
    trading,
    trading_sql,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            trading.abc_item_classes, trading_sql.ABC_CLASSES_SQL, id="ranking"
        ),
        pytest.param(
            exports.export_per_binding, exports_sql.BINDING_OUTPUTS_SQL, id="text"
        ),
        pytest.param(
            exports.export_workbooks, exports_sql.WORKBOOK_ROWS_SQL, id="workbooks"
        ),
        pytest.param(
            master_data.barcode_item_groups,
            master_data_sql.BARCODE_ITEM_GROUPS_SQL,
            id="iteration",
        ),
    ],
)
def test_results_match_sql_after_shuffle_output_loss(
    spark, sample_dir, losing_shuffle_output, query, sql
):
    assert assert_matches_sql(query(spark, sample_dir), sql, sample_dir) > 0
