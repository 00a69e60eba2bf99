"""Shared constants: aspect order, sentiment codes and model defaults."""

from __future__ import annotations

# Aspects in model-head order; prediction columns are "pred_" + name.
ASPECTS: tuple[str, ...] = (
    "price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others",
)

# Sentiment codes: -1 not mentioned, 0 negative, 1 positive, 2 neutral.
# A head's class index is code + 1.
CODE_NAMES: dict[int, str] = {-1: "None", 0: "Negative", 1: "Positive", 2: "Neutral"}
CODES: tuple[int, ...] = (-1, 0, 1, 2)
NUM_CLASSES = 4

# Display names used by the report for each prediction column.
DISPLAY_NAMES: dict[str, str] = {
    "price": "Price", "shipping": "Shipping", "outlook": "Outlook", "quality": "Quality",
    "size": "Size", "shop_service": "Service", "general": "General", "others": "Others",
}

# Report windows offered to users, in hours; anything else falls back to 24.
REPORT_WINDOWS: tuple[int, ...] = (1, 6, 12, 24, 168, 720)
DEFAULT_WINDOW_HOURS = 24

# Model input: serving sequence length, vocabulary cap, reserved ids.
MAX_LEN = 750
VOCAB_CAP = 10_000
PAD_ID = 0
UNK_ID = 1
PAD_TOKEN = ""
UNK_TOKEN = "[UNK]"

# Seeded train/validation split: a row goes to validation when the first
# 8 hex digits of md5("<seed>:<review_id>") sort below this threshold (~20%).
SPLIT_SEED = 42
VALIDATION_THRESHOLD = "33333333"

# Largest vocabulary (rows) that may be shipped to every executor.
MAX_BROADCAST_VOCAB = 2_000_000


def pred_col(aspect: str) -> str:
    return f"pred_{aspect}"


PRED_COLUMNS: tuple[str, ...] = tuple(pred_col(a) for a in ASPECTS)


def normalize_window(hours: int | None) -> int:
    """Report windows outside the offered choices mean 24 hours."""
    return hours if hours in REPORT_WINDOWS else DEFAULT_WINDOW_HOURS
