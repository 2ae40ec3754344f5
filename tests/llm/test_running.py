import pytest

from tests.support import to_multiset
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main


@pytest.mark.parametrize(
    "job",
    [
        queries.range_coded_tokens,
        queries.repeated_passages,
        queries.shingle_similarity_classes,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    request, spark, sample_dir, job
):
    baseline = to_multiset(job(spark, sample_dir))
    request.getfixturevalue("losing_shuffle_output")
    assert to_multiset(job(spark, sample_dir)) == baseline


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(
        ["token_length_histogram", "--data", sample_dir, "--out", str(tmp_path / "out")]
    )
    n_documents = (
        spark.read.parquet(str(tmp_path / "out"))
        .groupBy()
        .sum("n_documents")
        .first()[0]
    )
    assert n_documents == queries.read_table(spark, sample_dir, "documents").count()
