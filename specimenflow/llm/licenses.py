"""License detection using MinHash LSH over text windows, verified by exact shingle containment.

A notice is a small part of its document, so whole-document signatures would miss it. Documents are
instead split into windows with 50% overlap, using one width per template length bucket. Templates
are indexed at every offset, so a window inside a verbatim copy equals an indexed window and is
guaranteed to collide. The index is serialized in the task closure, so the corpus is scanned once
without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, get
from pyspark.sql.pandas.types import from_arrow_type

from specimenflow.llm.license_texts import TEMPLATES
from specimenflow.llm.words import (
    RaggedArray,
    find_sorted,
    concat_ranges,
    mix64,
    hash_shingles,
    slice_by_bytes,
    encode_utf8,
    decode_utf8,
    hash_words,
)

MAX_TEMPLATE_SHINGLES = 500_000

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "shingles": pa.int32(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)
_WINDOW_WIDTHS = np.array([1, 2, 4, 8, 16, 32])
_ROWS_PER_BAND = 2
_PREFILTER_BITS = 18
_SCAN_BYTES = 1 << 20
_NON_ASCII_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FEFF}]"
_PUNCTUATION_TO_SPACES = np.uint8(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)]
)


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and matching settings for a license scan.

    A document matches a template if it contains at least a ``min_containment`` fraction of the
    template's distinct shingles, ignoring case and punctuation. ``miss_chance`` bounds the false
    negative probability for a passage that barely meets the threshold due to word substitutions.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    miss_chance: float = 0.001

    def __post_init__(self) -> None:
        if not 0.5 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0.5 and at most 1")

    @property
    def window_similarity(self) -> float:
        """Minimum Jaccard similarity of a matching passage's best window to its template window.

        The windows inside a passage cover at least half of it, so the fraction of shingles missing
        from the best window is at most twice the fraction missing from the passage.
        """
        window_containment = 2 * self.min_containment - 1
        return window_containment / (2 - window_containment)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.window_similarity**_ROWS_PER_BAND
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``matches`` for each row of ``docs``, keeping duplicates.

    ``templates`` are (license, text) pairs; a license may have several. ``matches`` has one entry
    per detected license: its best template's ``containment``, the number of matched ``shingles``,
    and the zero-based positions of the first and last matched words. Entries are ordered by
    descending containment, descending shingles, then name, and ``license`` comes from the first
    entry. A text without a match, such as a null or empty one, has a null license and no entries.
    Other columns are ignored.

    Related licenses have near-duplicate templates, so a copy of either matches both. A partial
    match is dropped if a near-duplicate scores higher on matched shingles minus missing shingles.
    """
    index = _TemplateIndex(templates, settings)

    @arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def find_matches(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, _SCAN_BYTES)
        rows = [row for chunk in chunks for row in index.scan(texts[chunk])]
        return pa.array(rows, pa.list_(_MATCH_TYPE))

    scanned = docs.select("doc_id", find_matches("text").alias("matches"))
    return scanned.select(
        "doc_id", get("matches", 0)["license"].alias("license"), "matches"
    )


class _TemplateIndex:
    """LSH index mapping the sorted band keys of all template windows to their templates."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], settings: ScanSettings
    ) -> None:
        self._settings = settings
        self._licenses = [license_id for license_id, _ in templates]
        words = _hash_normalized_words(
            pa.array([text for _, text in templates], pa.string())
        )
        if not templates or words.sizes().min() < settings.shingle_words:
            raise ValueError(
                f"give templates of at least {settings.shingle_words} words each"
            )
        shingles = hash_shingles(words, settings.shingle_words)
        if len(shingles.values) > MAX_TEMPLATE_SHINGLES:
            raise ValueError(
                f"one scan takes at most {MAX_TEMPLATE_SHINGLES} template shingles"
            )
        self._sets = shingles.distinct()
        self._alike: dict[tuple[int, int], bool] = {}
        seeds = mix64(
            np.arange(1, settings.bands * _ROWS_PER_BAND + 1, dtype=np.uint64)
        )
        self._multipliers = (seeds.astype(np.uint32) | 1).reshape(
            settings.bands, _ROWS_PER_BAND
        )

        # Pick the widest window that fits entirely inside a copy of the template at any offset.
        min_lengths = _WINDOW_WIDTHS + np.maximum(_WINDOW_WIDTHS // 2, 1) - 1
        widths = _WINDOW_WIDTHS[
            np.searchsorted(min_lengths, shingles.sizes(), "right") - 1
        ]
        self._widths = np.unique(widths).tolist()
        entries = []
        for width in self._widths:
            template_ids, windows = _build_windows(shingles, width, stride=1)
            has_width = widths[template_ids] == width
            for keys in self._band_keys(windows[:, has_width]):
                entries.append(
                    keys.astype(np.uint64) << np.uint64(32)
                    | template_ids[has_width].astype("u8")
                )
        entries = np.unique(np.concatenate(entries))
        self._keys = (entries >> np.uint64(32)).astype(np.uint32)
        self._templates = entries.astype(np.uint32)
        # Most windows have no collisions; this small prefilter skips the binary search for them.
        self._screen = np.zeros(
            1 << max(_PREFILTER_BITS, len(entries).bit_length() + 3), bool
        )
        self._screen[self._keys & (len(self._screen) - 1)] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        shingles = hash_shingles(
            _hash_normalized_words(texts), self._settings.shingle_words
        )
        matches_by_text: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for text_id, template_id in zip(*self._retrieve(shingles)):
            if match := self._verify(shingles[text_id], template_id):
                matches_by_text[text_id][template_id] = match
        return [
            _best_per_license(self._without_lookalikes(matches))
            for matches in matches_by_text
        ]

    def _without_lookalikes(self, matches: dict[int, dict]) -> list[dict]:
        scores = {
            template_id: 2 * m["shingles"] - len(self._sets[template_id])
            for template_id, m in matches.items()
        }
        return [
            match
            for template_id, match in matches.items()
            if match["containment"] == 1
            or not any(
                scores[other_id] > scores[template_id]
                and self._look_alike(template_id, other_id)
                for other_id in scores
            )
        ]

    def _look_alike(self, left_id: int, right_id: int) -> bool:
        """Return whether two templates match each other but belong to different licenses."""
        if (left_id, right_id) not in self._alike:
            shingle_sets = self._sets[left_id], self._sets[right_id]
            overlap = len(np.intersect1d(*shingle_sets)) / max(map(len, shingle_sets))
            self._alike[left_id, right_id] = overlap >= self._settings.min_containment
        return (
            self._alike[left_id, right_id]
            and self._licenses[left_id] != self._licenses[right_id]
        )

    def _retrieve(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, template) candidate pairs that collide in any band."""
        pair_keys = []
        for width in self._widths:
            text_ids, windows = _build_windows(
                shingles, width, stride=max(width // 2, 1)
            )
            for keys in self._band_keys(windows):
                candidates = np.flatnonzero(
                    self._screen.take(keys & (len(self._screen) - 1))
                )
                starts = np.searchsorted(self._keys, keys[candidates], "left")
                hit_counts = (
                    np.searchsorted(self._keys, keys[candidates], "right") - starts
                )
                template_ids = self._templates[concat_ranges(starts, hit_counts)]
                pair_keys.append(
                    np.unique(
                        text_ids[candidates].repeat(hit_counts) * len(self._sets)
                        + template_ids
                    )
                )
        return np.divmod(np.unique(np.concatenate(pair_keys)), len(self._sets))

    def _band_keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each band, yield one key per window by hashing the band's MinHash values."""
        for band in self._multipliers:
            keys = np.zeros(windows.shape[1], np.uint32)
            for multiplier in band:
                keys ^= (windows * multiplier).min(axis=0)
                keys *= multiplier
                keys ^= keys >> 15
            yield keys

    def _verify(self, shingles: np.ndarray, template_id: int) -> dict | None:
        template_shingles = self._sets[template_id]
        positions, is_matched = find_sorted(template_shingles, shingles)
        num_matched = len(np.unique(positions[is_matched]))
        if num_matched / len(template_shingles) < self._settings.min_containment:
            return None
        first, last = np.flatnonzero(is_matched)[[0, -1]]
        return {
            "license": self._licenses[template_id],
            "containment": num_matched / len(template_shingles),
            "shingles": num_matched,
            "first_word": first,
            "last_word": last + self._settings.shingle_words - 1,
        }


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    encoded = encode_utf8(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    return hash_words(
        decode_utf8(
            RaggedArray(_PUNCTUATION_TO_SPACES.take(encoded.values), encoded.offsets)
        )
    )


def _build_windows(
    shingles: RaggedArray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and a matrix of shingles with one column per window."""
    counts = np.maximum((shingles.sizes() - width) // stride + 1, 0)
    text_ids = np.repeat(np.arange(len(shingles)), counts)
    starts = shingles.offsets[text_ids] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    return text_ids, shingles.values.astype(np.uint32).take(
        starts + np.arange(width)[:, None]
    )


def _best_per_license(matches: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for match in sorted(
        matches, key=lambda m: (-m["containment"], -m["shingles"], m["license"])
    ):
        best.setdefault(match["license"], match)
    return list(best.values())
