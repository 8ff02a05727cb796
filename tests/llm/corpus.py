"""Small test corpora. All texts, pages and benchmark items are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairloom.workspace import create_small_table

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "vé", "ri", "po", "gü", "an", "el")


def generate_text(seed, num_words, per_line=15):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return create_small_table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )


def edge_case_texts():
    """Return texts that cover edge cases in word, line and n-gram splitting."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "two  WORDS\n",
        "a a a a",
        "no\xa0break em\x85next\x1cfile\x00nul",
        "ÉCOLE İstanbul K 😀😀 😀 𝒳",
        "# * $ % & | < > #*$ it's they'll  'S <|endoftext|> 12.5% x² \xa0 y",
        "same line\nsame line\n\n\n \n \nsame line \nsame line",
        "tick tock " * 60,
        "z " * 45,
        "x" * 30_000,
        generate_text("very long", 30_000),
    ]


def write_corpus(folder: Path) -> str:
    """Write the four corpus tables, with exact and near duplicates, shared passages, boilerplate and benchmark leaks."""
    rng = random.Random(1)
    items = [
        generate_text(f"item {n}", length)
        for n, length in enumerate([30, 12, 10, 4, 25, 9, 40, 11, 15, 20, 18])
    ]
    texts = edge_case_texts() + [
        generate_text(n, rng.randint(10, 400)) for n in range(120)
    ]
    texts += [texts[20]] * 25 + [
        generate_text("near", 900).replace(" ", f" edit{n} ", 1) for n in range(12)
    ]
    texts += [
        f"{generate_text(-n, 40)} {generate_text('passage', 70, 5 + n)}\n{generate_text(-n - 99, n)}"
        for n in range(1, 16)
    ]
    texts += [
        f"Home | About us | {1990 + n}\n{generate_text(f'page {n}', 80)}"
        for n in range(45)
    ]
    texts += [
        f"{generate_text(item, 60)}, {item.replace(' ', '; ', 3).replace('k', 'K')}!"
        for item in items
    ]
    texts.append(" ".join(items))
    rng.shuffle(texts)

    ids = [3 * n - 20 for n in range(len(texts))]
    sources = rng.choices(
        ["hot", "Zed", "books", "ärzte", "", None], [8, 3, 3, 1, 1, 1], k=len(texts)
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": rng.choices(["en", "de", None], k=len(texts)),
            "source": sources,
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "benchmark": {
            "item_id": list(range(len(items) + 3)),
            "text": [*items, items[0], None, "?!"],
        },
        "labels": {
            "doc_id": ids,
            "quality": [int(len(text or "") > 300) for text in texts],
            "toxic": [int(" kaka " in (text or "")) for text in texts],
        },
        "pages": {
            "page_id": ids,
            "url": [source and f"http://{source}.test/a b" for source in sources],
            "html": texts,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
