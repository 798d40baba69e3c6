"""Small test corpora. All text is synthetic, including the PII."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "kept",
    "member",
    "digest",
    "score",
    "start",
    "text_key",
    "priority",
    "n_tokens",
    "a.b",
)

_EXTRA_FIELDS = dict.fromkeys(COLLIDING_COLUMNS, pa.string())
_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def write_corpus(folder, documents=(), labels=(), embeddings=()):
    for (name, columns), rows in zip(
        _SCHEMAS.items(), (documents, labels, embeddings), strict=True
    ):
        records = [{**dict.fromkeys(COLLIDING_COLUMNS, "extra"), **row} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema({**columns, **_EXTRA_FIELDS})),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_texts(corpus_dir):
    """Return (doc_id, text) for every document, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]


def make_documents_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def random_text(rng, n_words):
    def random_word():
        return "".join(
            rng.choices(
                ["ka", "lo", "mi", "ne", "ru", "st", "é", "th"], k=rng.randint(1, 4)
            )
        )

    return " ".join(
        random_word() + rng.choice([""] * 8 + [",", ".", ".\n"]) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents():
    """Build documents with null, empty and very long texts, exact and near duplicates, and duplicate or null IDs."""
    rng = random.Random(3)
    base_texts = [random_text(rng, rng.randint(30, 200)) for _ in range(60)]
    passage = random_text(rng, 70)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "word",
        "WORD ",
        "12345 !!",
        "日本語の文章。" * 90,
        "\N{DOG}\x00\x1f\x85\xa0 é\r\n",
    ]
    edge_cases += [
        "x" * 30_000,
        "ab " * 3000,
        random_text(rng, 30_000),
        "it's <|endoftext|> we'll  see\n\n",
    ]
    edge_cases += [
        "\N{DOG} Write to kim@example.org or +1 (555) 010-0199 from 192.0.2.7, card 4111 1111 1111 1111."
    ]
    edge_cases += [base_texts[0]] * 30 + [
        apply_random_edits(rng, passage * 3, n_edits % 4) for n_edits in range(12)
    ]
    edge_cases += [
        f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}" for _ in range(8)
    ]
    rows = [
        *enumerate(base_texts, 100),
        *enumerate(edge_cases, 200),
        (-5, base_texts[1]),
        (2**63 - 1, base_texts[2]),
    ]
    rows += [
        (103, base_texts[3]),
        (103, base_texts[3]),
        (104, random_text(rng, 90)),
        (None, base_texts[5]),
        (None, random_text(rng, 90)),
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["xx", "yy", None][size % 3],
            "source": ["a", "a", None][size % 7 % 3],
        }
        for doc_id, text in rows
        for size in [len(text or "")]
    ]


def edge_case_embeddings():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = [
        *base,
        *base[:10] * 3,
        *base[0] + rng.normal(0, 0.05, (30, 16)),
        *[base[1]] * 20,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] * 16,
        [math.nan] + [1.0] * 15,
        [math.inf] + [1.0] * 15,
    ]
    vectors = (
        [vector.tolist() for vector in vectors]
        + invalid_vectors * 2
        + [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0], [3e38] * 16]
    )
    rows = [
        *enumerate(vectors),
        (20, vectors[20]),
        (21, vectors[22]),
        (None, vectors[23]),
        (None, [5.0]),
    ]
    return [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]


def brute_force_components(ids, is_linked):
    """Return each row's degree and the minimum ID in its connected component, comparing all pairs."""
    adjacency = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for start, neighbors in enumerate(adjacency):
        visited, frontier = {start}, {start}
        while (
            frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
            - visited
        ):
            visited |= frontier
        results.append(
            (
                len(neighbors),
                min({ids[node] for node in visited} - {None}, default=None),
            )
        )
    return results
