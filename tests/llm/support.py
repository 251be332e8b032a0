"""Helpers for building and checking small synthetic test corpora."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from canlake.llm.tokens import tokenizer_path

SYLLABLES = "ba co di fu ga he ki lo mu na pe qui ra se ti vo wa xe yo zu ön çé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Two words",
    "ÉCOLE école İstanbul ſ K 𝒳 👍🏽 é no break 日本語のテキスト",
    "a\x00b \x1c c\x85d",
    "ends with a line feed\n",
    "\n\nCR LF\r\nlines\r\n\r\nCR LF\r\n",
    "same same same same same same same same",
    "it's <|endoftext|> 12,345.6 x.y,z ...  two  blanks ,. é, ×.",
    "x" * 5_000,
]


def generate_text(seed, num_words):
    """Generate a sentence of random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def replace_random_words(text, seed, num_edits):
    """Replace up to `num_edits` randomly chosen words with synthetic ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)[:-1]
    return " ".join(words)


def create_documents_df(spark, texts, ids=None, num_partitions=3):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions, "text", "doc_id")


def add_conflicting_columns(df, *names):
    """Add columns that may collide with an operator's internal names, one that needs quoting, and a map column."""
    extra_columns = [f"'extra' AS `{name}`" for name in (*names, "a.b c")]
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS tags")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name, text, eos_id):
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def uses_python_workers(plan):
    return bool(re.search("Python|Pandas|Arrow", plan))
