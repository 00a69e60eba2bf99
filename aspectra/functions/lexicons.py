"""Default lexicons of the review cleaner.

These values must stay exactly as they are for cleaned text (and therefore
vocabularies and trained models) to be compatible with existing models.
"""

from __future__ import annotations

# Letters kept by normalisation besides a-z: the 67 precomposed lower-case
# Vietnamese letters.
VIETNAMESE_LETTERS = (
    "àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ"
)

# Stop words removed after slang expansion; the list names "sẽ" twice, so it
# holds 43 distinct words.
STOP_WORDS: tuple[str, ...] = tuple(dict.fromkeys([
    "là", "ở", "và", "có", "cho", "của", "trong", "được", "với", "một", "những", "khi", "thì", "như",
    "này", "đó", "các", "đã", "ra", "về", "ạ", "rồi", "gì", "nào", "sẽ", "nha", "nhé", "à", "ơi", "ha",
    "vậy", "nhỉ", "thôi", "chứ", "đi", "thật", "luôn", "quá", "tôi", "bạn", "ai", "cũng", "lại", "sẽ",
]))

# Slang rewrites applied to whole tokens, once (27 entries).
SLANG: dict[str, str] = {
    "dc": "được", "đc": "được", "k": "không", "ko": "không", "kh": "không", "hong": "không",
    "hok": "không", "hum": "hôm", "mn": "mọi_người", "mik": "mình", "mk": "mình", "j": "gì",
    "vs": "với", "cx": "cũng", "ntn": "như_thế_nào", "thik": "thích", "thjk": "thích", "dcmm": "được",
    "ok": "ổn", "oki": "ổn", "oke": "ổn", "okie": "ổn", "ms": "mới", "trc": "trước", "sau": "sau",
    "qa": "quá", "qaá": "quá",
}
