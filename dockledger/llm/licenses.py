"""License scanning with MinHash LSH candidate retrieval and shingle containment verification.

Texts are split into shingle windows with 50% overlap, and templates into chunks short enough that
each fits entirely within some window. This gives a lower bound on the similarity between a chunk
and its window, and each chunk's LSH banding is chosen to reach the target collision probability at
that similarity. Windows are matched to chunks with a broadcast join, so only collisions are
shuffled. Only built-in Spark expressions are used.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.columns import (
    bind_once,
    text_or_empty,
    window_at,
    window_starts,
    split_words,
)
from dockledger.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from dockledger.llm.tables import literal_table

# Cap the total template size because templates are broadcast.
MAX_TEMPLATE_SHINGLES = 50_000

# Alphanumeric term patterns for Spark and Python. Scans ignore case, punctuation and line breaks.
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_TEMPLATE_TERM_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings.

    ``containment`` is the minimum fraction of a template's shingles required for a match, and
    ``stride`` is the step between windows. Shingles default to three words, the length of the
    shortest notices. A notice altered only by word substitutions is retrieved with probability at
    least ``collision_probability``, using at most ``max_hashes`` hashes.
    """

    shingle_words: int = 3
    containment: float = 0.8
    stride: int = 4
    collision_probability: float = 0.9999
    max_hashes: int = 128

    @property
    def window(self) -> int:
        """Window size in shingles."""
        return 2 * self.stride

    def least_similarity(self, chunk_size: int) -> float:
        """Return the Jaccard similarity of a chunk and a window at the containment threshold."""
        min_overlap = math.ceil(self.containment * chunk_size - 1e-9)
        return min_overlap / (self.window + chunk_size - min_overlap)

    def banding(self, chunk_size: int) -> tuple[int, int]:
        """Return the most selective (rows per band, bands) meeting ``collision_probability``."""
        similarity = self.least_similarity(chunk_size)
        for rows in range(self.max_hashes, 0, -1):
            log_miss_prob = math.log1p(
                -min(similarity**rows, self.collision_probability)
            )
            bands = math.ceil(math.log1p(-self.collision_probability) / log_miss_prob)
            if rows * bands <= self.max_hashes:
                return rows, bands
        raise ValueError(
            f"{self.max_hashes} hashes cannot give this collision probability"
        )


class _TemplateChunk(NamedTuple):
    template: str
    shingles: list[str]
    rows: int
    bands: int


def _build_template_shingles(
    template: LicenseTemplate, settings: ScanSettings
) -> list[str]:
    terms = _TEMPLATE_TERM_PATTERN.findall(template.text.lower())
    width = settings.shingle_words
    if len(terms) < width:
        raise ValueError(f"template {template.name} is shorter than one shingle")
    return [
        " ".join(terms[start : start + width])
        for start in range(len(terms) - width + 1)
    ]


def _split_template(
    name: str, shingles: list[str], settings: ScanSettings
) -> Iterator[_TemplateChunk]:
    num_chunks = math.ceil(len(shingles) / (settings.stride + 1))
    for start, end in pairwise(
        i * len(shingles) // num_chunks for i in range(num_chunks + 1)
    ):
        chunk = set(shingles[start:end])
        yield _TemplateChunk(name, sorted(chunk), *settings.banding(len(chunk)))


def _build_shingles(terms: Column, width: int) -> Column:
    def to_shingles(words: Column) -> Column:
        starts = window_starts(words, width)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", *window_at(words, start, width))
        )

    return bind_once(terms, to_shingles)


def _compute_band_keys(shingles: Column, bands_by_rows: dict[int, int]) -> Column:
    """Return a (``rows``, ``band``, ``key``) struct per band of the shingles' MinHash signature."""

    def index_range(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1))

    def compute_signature(hashes: Column) -> Column:
        return F.transform(
            index_range(max(rows * bands for rows, bands in bands_by_rows.items())),
            lambda seed: F.array_min(
                F.transform(hashes, lambda value: F.xxhash64(seed, value))
            ),
        )

    def hash_bands(signature: Column, rows: int) -> Column:
        return F.transform(
            index_range(bands_by_rows[rows]),
            lambda band: F.struct(
                F.lit(rows).alias("rows"),
                band.alias("band"),
                F.xxhash64(*window_at(signature, band * rows, rows)).alias("key"),
            ),
        )

    return bind_once(
        bind_once(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle)),
            compute_signature,
        ),
        lambda signature: F.concat(
            *(hash_bands(signature, rows) for rows in bands_by_rows)
        ),
    )


def _build_candidate_windows(
    docs: DataFrame, template_shingles: set[str], margin: int, settings: ScanSettings
) -> DataFrame:
    """Return each window's ``start`` and its ``context`` terms, beginning at ``context_start``.

    A window and a chunk can share a MinHash value only if they share a shingle. Windows without any
    of ``template_shingles`` can never collide, so they are skipped before computing signatures.
    """
    terms = F.col("terms")
    width = settings.shingle_words
    hits = F.filter(
        window_starts(terms, width),
        lambda pos: F.concat_ws(" ", *window_at(terms, pos, width)).isin(
            sorted(template_shingles)
        ),
    )

    def enclosing_starts(pos: Column) -> Column:
        last_start = pos - pos % settings.stride
        return F.array(F.greatest(last_start - settings.stride, F.lit(0)), last_start)

    context_start = F.greatest(F.col("start") - margin, F.lit(0))
    context = F.slice(
        terms, context_start + 1, 2 * margin + settings.window + width - 1
    )
    return (
        docs.select(
            "doc_id",
            split_words(F.lower(text_or_empty()), _TERM_PATTERN).alias("terms"),
        )
        .withColumn(
            "starts", F.array_distinct(F.flatten(F.transform(hits, enclosing_starts)))
        )
        # With a plain explode, Spark would infer a filter that evaluates starts two more times.
        .withColumn("start", F.explode_outer("starts"))
        .where(F.col("start").isNotNull())
        .select(
            "doc_id",
            "start",
            context_start.alias("context_start"),
            context.alias("context"),
        )
    )


def _expanded_window_shingles(
    margin: Column, settings: ScanSettings
) -> tuple[Column, Column]:
    """Return the start position and shingles of a window expanded by ``margin`` on both sides."""
    start = F.greatest(F.col("start") - margin, F.lit(0))
    end = F.col("start") + margin + (settings.window + settings.shingle_words - 1)
    terms = F.slice("context", start - F.col("context_start") + 1, end - start)
    return start, _build_shingles(terms, settings.shingle_words)


def _find_lsh_candidates(
    spark: SparkSession,
    windows: DataFrame,
    chunks: list[_TemplateChunk],
    settings: ScanSettings,
) -> DataFrame:
    """Return the distinct (window, ``template``) pairs that collide in at least one LSH band."""
    bands_by_rows = dict(sorted((chunk.rows, chunk.bands) for chunk in chunks))
    lsh_index = (
        literal_table(
            spark,
            chunks,
            "template string, shingles array<string>, rows int, bands int",
        )
        .select(
            "template",
            F.struct("rows", "bands").alias("own"),
            F.inline(_compute_band_keys(F.col("shingles"), bands_by_rows)),
        )
        .where("rows = own.rows AND band < own.bands")
    )
    _, shingles = _expanded_window_shingles(F.lit(0), settings)
    return (
        windows.withColumn("keys", _compute_band_keys(shingles, bands_by_rows))
        .select(*windows.columns, F.inline_outer("keys"))
        .join(F.broadcast(lsh_index), ["rows", "band", "key"])
        .select(*windows.columns, "template")
        .distinct()
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Find license template matches in each document.

    Returns ``doc_id``, ``license``, ``template``, ``containment`` and ``first_term``. Containment
    is the exact fraction of the template's distinct shingles found within one template length of a
    candidate window. The highest-scoring match is reported, with ties broken by earliest position.
    ``first_term`` is the zero-based term index of its first matching shingle.

    Texts are scanned in full. Null, empty and unlicensed texts produce no rows, as does an empty
    input. Rows with the same ``doc_id``, including null, are reported as one document. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    shingles = {
        template.name: _build_template_shingles(template, settings)
        for template in templates
    }
    if not 0 < len(shingles) == len(templates):
        raise ValueError("there must be templates, each with a name of its own")
    if sum(map(len, shingles.values())) > MAX_TEMPLATE_SHINGLES:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_SHINGLES} shingles"
        )

    chunks = [
        chunk
        for name in shingles
        for chunk in _split_template(name, shingles[name], settings)
    ]
    margin = max(map(len, shingles.values()))
    windows = _build_candidate_windows(
        docs, set().union(*shingles.values()), margin, settings
    )
    templates_df = literal_table(
        spark,
        [
            (template.name, template.license, shingles[template.name])
            for template in templates
        ],
        "template string, license string, wording array<string>",
    )

    start, nearby_shingles = _expanded_window_shingles(F.size("wording"), settings)
    matched = F.array_intersect("nearby", "wording")
    ranking_key = F.struct(
        (F.size(matched) / F.size(F.array_distinct("wording"))).alias("containment"),
        (1 - start - F.array_position("nearby", F.get(matched, 0))).alias("earliness"),
    )
    return (
        _find_lsh_candidates(spark, windows, chunks, settings)
        .join(F.broadcast(templates_df), "template")
        .withColumn("nearby", nearby_shingles)
        .groupBy("doc_id", "license", "template")
        .agg(F.max(ranking_key).alias("best"))
        .where(F.col("best.containment") >= settings.containment)
        .withColumn("first_term", -F.col("best.earliness"))
        .select("doc_id", "license", "template", "best.containment", "first_term")
    )
