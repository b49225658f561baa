"""Column expressions shared by batch and streaming jobs. All run inside the JVM."""

from postlytics.functions.numbers import strict_int, strict_long
from postlytics.functions.text import (
    clean_text, clean_tokens, sanitize_text, split_words, text_length,
    word_count, words)
from postlytics.functions.time import (
    epoch_millis_to_ts, format_created_at, parse_compact_time,
    parse_created_at, time_slot)

__all__ = [
    "clean_text", "clean_tokens", "epoch_millis_to_ts", "format_created_at",
    "parse_compact_time", "parse_created_at", "sanitize_text", "split_words",
    "strict_int", "strict_long", "text_length", "time_slot", "word_count",
    "words",
]
