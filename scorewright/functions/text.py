"""SQL expressions for text processing."""

from __future__ import annotations


def text_digest(text: str) -> str:
    """Return the SHA-256 digest of the full text, so matching duplicates shuffles only 32 bytes per text."""
    return f"unhex(sha2({text}, 256))"


def normalize_category(category: str = "category") -> str:
    """Lowercase a category and trim leading and trailing spaces. Other whitespace is preserved."""
    return f"lower(trim({category}))"


def folded(text: str) -> str:
    """Lowercase text, collapse each run of whitespace (including Unicode) to one space, and trim."""
    return rf"trim(regexp_replace(lower({text}), r'[\s\p{{Z}}]+', ' '))"


def word_count(text: str) -> str:
    """Count the tokens in the trimmed text when split on runs of ASCII whitespace, including empty ones."""
    return rf"(regexp_count(trim({text}), r'\s+') + 1)"


def words(text: str) -> str:
    """Tokenize text into lowercase runs of letters and digits, in any script."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
