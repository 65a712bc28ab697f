"""Fixed vocabularies of the news service.

The order of every list matters: it decides ties (the first listed entity or
intent wins) and the order of output columns.
"""

from __future__ import annotations

# Tracked entities, in the order of the daily trend columns.
TRACKED_ENTITIES = ["Bank Indonesia", "BI rate", "IHSG", "rupiah", "inflasi", "OJK"]

# Entities in the order a question is searched for them (a different order).
QUESTION_ENTITY_PRIORITY = ["IHSG", "rupiah", "inflasi", "BI rate", "OJK", "Bank Indonesia"]

# Intent keywords, per intent, in the order intents win ties.
INTENT_KEYWORDS = {
    "trend_analysis": [
        "tren", "perkembangan", "bulan ini", "minggu ini", "historis",
        "pergerakan", "naik", "turun", "fluktuasi",
    ],
    "entity_news": [
        "berita", "terbaru", "hari ini", "update", "info", "kabar",
        "laporan", "rilis", "pengumuman",
    ],
    "comparative": [
        "bandingkan", "vs", "versus", "dibanding", "lebih baik",
        "lebih buruk", "perbandingan",
    ],
    "factual_query": [
        "apa", "apa itu", "jelaskan", "definisi", "maksud", "artinya",
        "bagaimana cara",
    ],
}

INTENTS = list(INTENT_KEYWORDS)
DEFAULT_INTENT = "factual_query"

# Name of the vector collection.
COLLECTION_NAME = "financial_news"

# Look-back of a trend question and the threshold above which a trend rises.
DEFAULT_TREND_DAYS = 7
RISING_ABOVE = 2

# Intent model labels are taken at or above this score.
MODEL_SCORE_THRESHOLD = 0.7


def slug(name: str) -> str:
    """Column-name form of an entity: lower case, spaces turned into '_'."""
    return name.lower().replace(" ", "_")


def mention_column(name: str) -> str:
    return "mentions_" + slug(name)


MENTION_COLUMNS = [mention_column(e) for e in TRACKED_ENTITIES]
