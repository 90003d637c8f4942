"""Synthetic test data builders and reference implementations for the corpus operators."""

import random

import pyarrow.parquet as pq

# Synthetic edge cases: null or empty text, no words, no letters, non-Latin scripts, unusual whitespace, very long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "12345 !!! ---",
    "\u0301\u0301",
    "İSTANBUL ẞ Straße ΣΊΣΥΦΟΣ",
    "日本語のテキスト 😀 👩‍👩‍👧",
    "a\u00a0 b \u2003c\u0085 \x1c d\x00e",
    "it's  we'LL   they're\n\n 'd ''s <|endoftext|> x",
    "z" * 30_000,
    "long text " * 120_000,
]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def embeddings(spark, rows):
    rows = [
        (vec_id, vector.tolist() if hasattr(vector, "tolist") else vector, label)
        for vec_id, vector, label in rows
    ]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def read_sample_table(sample, table_name):
    return pq.read_table(f"{sample.dir}/{table_name}.parquet").to_pandas()


def prose(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "ur", "sha", "vo", "ne", "dri", "pu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component, using breadth-first search."""
    component_ids = {}
    for root in sorted(nodes):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and is_linked(node, other)
            ]
            component_ids |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return component_ids
