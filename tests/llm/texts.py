"""Small invented tables with awkward rows, shared by the tests of the corpus operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words in lines; the same seed gives the same text."""
    r = random.Random(seed)
    parts = ["ba", "lo", "mi", "ten", "sur", "é", "ka", "ßo", "in", "ra"]
    out = []
    for i in range(words):
        out.append("".join(r.choice(parts) for _ in range(r.randint(1, 4))) + (". " if i % 9 == 8 else " "))
        if i % 40 == 39:
            out.append("\n")
    return "".join(out)


def awkward() -> list[tuple]:
    """Rows with nulls, empty, blank and very long texts, copies, near copies and odd characters."""
    texts = [None, "", "  \n\t ", "one", "One two", "a b c", "x" * 70_000, prose(1, 30_000), " \x85 \x0b\x1c word"]
    texts += [prose(k, 60 + 7 * k) for k in range(2, 40)]
    texts += [prose(5, 95), prose(5, 95), prose(5, 95) + "extra", "İstanbul Σ ǅ don't 12,5% of́ <|endoftext|> été"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return [*rows, (None, "null id", "en", "s1", 7), (None, prose(5, 95), None, None, None)]
