"""Helpers for generating small synthetic corpora and loading rows from the sample tables."""

import random
import re

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def generate_overlapping_documents(seed, n_documents=60):
    """Generate (doc_id, text) rows with shared passages, plus edge cases and duplicate rows."""
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(3, 120)) for _ in range(8)]
    passages += ["é日本語 😀 " * 12, "a" * 300]

    def generate_fragment():
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage)) :][: rng.randint(40, 400)]
        return rng.choice(
            [
                passage,
                excerpt,
                generate_text(rng, rng.randint(1, 40)),
                generate_text(rng, 30, 2),
            ]
        )

    rows = [
        (
            doc_id,
            rng.choice([" ", "\n", " \t"]).join(
                generate_fragment() for _ in range(rng.randint(1, 5))
            ),
        )
        for doc_id in rng.sample(range(-20, 500), n_documents)
    ]
    long_text = generate_text(rng, 20_000)
    edge_cases = [
        (600, None),
        (601, ""),
        (602, " \n\t "),
        (603, "\0" * 80),
        (604, "\0" * 60 + "x"),
        (605, long_text),
        (2**62, long_text[5000:] + " " + passages[0]),
        (None, passages[1] + " " + passages[2]),
        (rows[0][0], rows[1][1] + " again"),
    ]
    return rows + edge_cases + rows[2:4]


def load_sample_rows(data_root, table_name, *columns, scale="sf0.001"):
    arrow_table = pq.read_table(
        data_root / scale / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
