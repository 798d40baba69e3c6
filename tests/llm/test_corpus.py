import pyarrow as pa

from kibblefit.llm.batches import iter_key_groups, iter_text_blocks
from kibblefit.llm.corpus import lowest, select_texts, uniform


def test_sample_size_is_close_to_limit_and_independent_of_partitioning(spark):
    def collect_sample(df, n_rows):
        return sorted(lowest(df, uniform(0, "id"), n_rows).collect())

    df = spark.range(20_000)
    assert 970 <= len(collect_sample(df, 1000)) <= 1000 and collect_sample(
        df, 1000
    ) == collect_sample(df.repartition(7), 1000)
    assert (
        collect_sample(spark.range(30).union(spark.range(30)), 60)
        == spark.range(30).collect()
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(docs_df).first().text == "a\N{REPLACEMENT CHARACTER}b"


def test_text_blocks_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["skipped", "ab", "", "cd", "efghij", "k"]})[1:]
    assert [block["text"].to_pylist() for block in iter_text_blocks([batch], 4)] == [
        ["ab", "", "cd"],
        ["efghij"],
        ["k"],
    ]


def test_key_groups_are_merged_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    assert [
        group["key"].to_pylist() for group in iter_key_groups(batches, ["key"])
    ] == [[1], [2, 2, 2], [3], [4, 4]]
