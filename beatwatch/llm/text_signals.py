"""Count-based quality signals that measure how closely a text resembles prose."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatwatch.llm import words as W
from beatwatch.llm.frames import ScanResult, scan_texts

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_upper": "letters A to Z",
    "n_lower": "letters a to z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words that start with a letter and end with no symbol",
    "n_lower_words": "words that start with one of a to z",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before them",
}

_REPEAT_WINDOW = 8

(
    _SPACE,
    _CONTINUATION,
    _SYMBOL,
    _DIGIT,
    _EXCLAMATION,
    _OTHER,
    _UPPER,
    _LOWER,
    _NON_ASCII,
) = range(9)
_NUM_BYTE_CLASSES = _NON_ASCII + 1


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _CONTINUATION if byte < 192 else _NON_ASCII
    character = chr(byte)
    checks = {
        _SPACE: character in W.WHITESPACE,
        _SYMBOL: character in "#*$%&|<>",
        _DIGIT: character.isdigit(),
        _EXCLAMATION: character == "!",
        _UPPER: character.isupper(),
        _LOWER: character.islower(),
    }
    return next(
        (byte_class for byte_class, matches in checks.items() if matches), _OTHER
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def compute_text_signals(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``SIGNALS`` columns. All counts are 0 for null or empty text."""
    return scan_texts(
        df, _compute_batch_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_batch_signals(texts: pa.Array) -> ScanResult:
    words = W.split_words(texts)
    text_ids, hashes = words.owners, words.hashes()
    byte_classes = W.translate(words.data, _BYTE_CLASS_TABLE)
    bins = (
        np.repeat(np.arange(len(texts)) * _NUM_BYTE_CLASSES, np.diff(words.text_bounds))
        + byte_classes
    )
    class_counts = (
        np.bincount(bins, minlength=len(texts) * _NUM_BYTE_CLASSES)
        .reshape(-1, _NUM_BYTE_CLASSES)
        .T.copy()
    )
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1]
    line_text_ids, line_hashes = _hash_nonblank_lines(words)
    word_keys = _make_per_text_keys(hashes, text_ids)

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    n_lines = count_per_text(line_text_ids)
    n_distinct_lines = count_per_text(
        line_text_ids[_unique_indices(_make_per_text_keys(line_hashes, line_text_ids))]
    )
    return np.arange(len(texts)), {
        "n_words": words.counts,
        "word_chars": class_counts[_SYMBOL:].sum(axis=0),
        "n_symbols": class_counts[_SYMBOL],
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_per_text(
            text_ids[_in_repeated_window(hashes, text_ids, words.counts)]
        ),
        "n_lines": n_lines,
        "n_upper": class_counts[_UPPER],
        "n_lower": class_counts[_LOWER],
        "n_digits": class_counts[_DIGIT],
        "n_exclamations": class_counts[_EXCLAMATION],
        "n_plain_words": count_per_text(
            text_ids[(first_class >= _UPPER) & (last_class != _SYMBOL)]
        ),
        "n_lower_words": count_per_text(text_ids[first_class == _LOWER]),
        "n_distinct_words": count_per_text(text_ids[_unique_indices(word_keys)]),
        "n_stutters": count_per_text(text_ids[1:][word_keys[1:] == word_keys[:-1]]),
    }


def _make_per_text_keys(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with the text id so that keys match only for equal content in the same text."""
    return hashes + text_ids.astype(np.uint64) * W.GOLDEN_RATIO_64


def _unique_indices(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return np.append(order[:1], order[1:][np.diff(keys[order]) != 0])


def _hash_nonblank_lines(words: W.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    is_nonblank = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = starts[is_nonblank]
    ends = ends[is_nonblank]
    text_ids = np.searchsorted(words.text_bounds, starts, side="right") - 1
    return text_ids, W.hash_spans(words.data, starts, ends)


def _in_repeated_window(
    hashes: np.ndarray, text_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(W.count_remaining_words(counts) >= _REPEAT_WINDOW)
    keys = _make_per_text_keys(W.hash_windows(hashes, range(_REPEAT_WINDOW)), text_ids)[
        starts
    ]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_idx, duplicate_idx + 1)]]
    covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
