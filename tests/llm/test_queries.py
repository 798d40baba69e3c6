import duckdb
import pytest

from kibblefit.llm import queries
from kibblefit.llm.__main__ import main
from kibblefit.plans import equivalent_sql
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.near_copy_groups])
def test_query_matches_equivalent_sql(spark, awkward_corpus, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{awkward_corpus}/documents.parquet'"
        )
        expected = connection.sql(equivalent_sql(query))
        result_df = query(spark, awkward_corpus)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["exact_copy_groups", small_tables, "--output", f"{tmp_path}/groups"])
    assert spark.read.parquet(f"{tmp_path}/groups").count() == 200
    with pytest.raises(SystemExit):
        main(["read_documents", small_tables])
