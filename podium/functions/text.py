"""SQL expressions for speech text."""


def lower_case(text: str) -> str:
    """Lowercase text using the UNICODE collation, so the result is locale-independent."""
    return f"lower({text} COLLATE UNICODE) COLLATE UTF8_BINARY"


def words(column: str) -> str:
    """Tokenize the full text into runs of letters, each lowercased separately. Keeps duplicates."""
    tokens = rf"regexp_extract_all(coalesce({column}, ''), r'\p{{L}}+', 0)"
    lowercased = lower_case(f"array_join({tokens}, ' ')")
    return f"array_remove(split({lowercased}, ' '), '')"


def distinct_words(column: str) -> str:
    return f"array_distinct({words(column)})"


def fingerprint(column: str) -> str:
    """Compute a 32-byte SHA-256 digest to compare texts without shuffling them. Preserves nulls."""
    return f"unhex(sha2({column}, 256))"
