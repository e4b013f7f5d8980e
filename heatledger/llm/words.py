"""Word tokenization rules shared by Spark SQL expressions and Python helpers.

*Whitespace tokens* are delimited by ASCII whitespace, matching ``bytes.split`` in Python. *Normalised words*
are also delimited by ASCII punctuation and control characters, and have A to Z lower-cased.
"""

from string import ascii_lowercase, ascii_uppercase

TEXT = "coalesce(text, '')"
TEXT_BYTES = f"CAST({TEXT} AS binary)"

WHITESPACE_TOKENS = rf"regexp_extract_all({TEXT}, r'[^\x20\x09-\x0D]+', 0)"

# List separators individually: Java regex matches single characters with one table lookup, but checks ranges sequentially.
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_WORD_PATTERN = "r'[^" + "".join(rf"\x{byte:02X}" for byte in _SEPARATORS) + "]+'"
NORMALISED_WORDS = f"regexp_extract_all(translate({TEXT}, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}, 0)"
NORMALISED_WORD_COUNT = f"regexp_count({TEXT}, {_WORD_PATTERN})"

_NORMALISATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()


def split_normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalised words."""
    return text.translate(_NORMALISATION_TABLE).split()
