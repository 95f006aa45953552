"""Detect credentials in text with regex patterns and sliding-window entropy, using only DataFrame functions."""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import select_document_texts, deduplicate_by_id

# High-entropy false positives: numbers, words and paths, constant names, UUIDs and placeholders.
ALLOW_LIST = (
    r"^[0-9_/-]+$",
    r"^[A-Z]?[a-z_/-]+$",
    r"^[A-Z]+_[A-Z_]*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|abcdefgh|01234567",
)


@dataclass(frozen=True)
class PatternDetector:
    """Detects leftmost non-overlapping ``pattern`` matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def accepts(self, match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group))
            >= self.min_length
        )


@dataclass(frozen=True)
class EntropyDetector:
    """Detects runs of ``alphabet`` characters where any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float
    allow_list: Sequence[str] = ALLOW_LIST

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"

    def accepts(self, match: Column) -> Column:
        is_allowed = match.rlike(
            "|".join(f"(?:{entry})" for entry in self.allow_list) or "(?!)"
        )
        entropy = peak_entropy(
            match, self.alphabet, self.window, enough_bits=self.min_bits
        )
        return F.when(is_allowed, False).otherwise(entropy >= self.min_bits)


# Password and token assignments, access key IDs, and long lowercase hexadecimal strings.
PATTERN_DETECTORS = (
    PatternDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    PatternDetector("access", "AKIA[A-Z0-9]{14,}"),
    PatternDetector("hex", "[0-9a-f]{16,}"),
)
ENTROPY_DETECTORS = (
    EntropyDetector("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    EntropyDetector(
        "entropy_token",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)


def scan_secrets(
    documents: DataFrame,
    detectors: Sequence[PatternDetector | EntropyDetector] = (
        *PATTERN_DETECTORS,
        *ENTROPY_DETECTORS,
    ),
) -> DataFrame:
    """Return the ``findings`` for each ``doc_id`` as an array of ``kind``, ``start`` and ``stop`` structs.

    Offsets are zero-based code points, and ``stop`` is exclusive. Findings are sorted by start, then by the order of
    ``detectors``; different kinds may overlap. Only lengths and offsets are shuffled or returned, never the secrets.

    Null or empty text has no findings, and text is never truncated. Rows with a null ID are dropped, the rest are
    deduplicated by ID, and other columns are ignored. Empty input returns no rows.
    """
    extracted_df = select_document_texts(deduplicate_by_id(documents)).withColumn(
        "matches",
        F.array(
            *(
                F.regexp_extract_all("text", F.lit(detector.pattern), 0)
                for detector in detectors
            )
        ),
    )
    evaluated_matches = F.concat(
        *(
            _evaluate_matches(detector, index)
            for index, detector in enumerate(detectors)
        )
    )
    matches_df = extracted_df.select(
        "doc_id", F.posexplode_outer(evaluated_matches).alias("place", "match")
    )
    offset_window = (
        Window.partitionBy("doc_id", "detector")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        matches_df.select("doc_id", "place", "match.*")
        .repartition("doc_id")
        .withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(offset_window))
    )
    finding = F.struct(
        (F.col("stop") - F.col("length")).alias("start"), "detector", "stop"
    )
    sorted_findings = F.sort_array(F.collect_list(F.when(F.col("accepted"), finding)))
    kinds = F.lit([detector.kind for detector in detectors])
    findings = F.transform(
        sorted_findings,
        lambda x: F.struct(
            kinds[x.detector].alias("kind"),
            x.start.alias("start"),
            x.stop.alias("stop"),
        ),
    )
    return offsets_df.groupBy("doc_id").agg(findings.alias("findings"))


def peak_entropy(
    candidate: Column, alphabet: str, window: int, enough_bits: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``window`` characters.

    A window's entropy is log2(window) - mass / window, where mass is the sum of count * log2(count) over its distinct
    characters. Each step changes only two counts, so the mass is updated incrementally. Updates stop at the first
    window that reaches ``enough_bits``. Returns null for strings shorter than ``window``.
    """
    mass_by_count = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    mass_deltas = F.lit(
        [
            current - previous
            for previous, current in zip(mass_by_count, mass_by_count[1:])
        ]
    )
    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(alphabet)) - 1,
    )
    lagged_codes = F.slice(
        F.concat(F.array_repeat(F.lit(-1), window), codes), 1, F.length(candidate)
    )
    steps = F.zip_with(
        codes,
        lagged_codes,
        lambda new, old: F.struct(new.alias("enters"), old.alias("leaves")),
    )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def advance_window(state: Column, step: Column) -> Column:
        was_full = step.leaves >= 0
        removed = F.when(
            was_full, mass_deltas[state.counts[step.leaves] - 1]
        ).otherwise(0.0)
        added = mass_deltas[
            state.counts[step.enters] - (step.enters == step.leaves).cast("int")
        ]
        counts = F.transform(
            state.counts,
            lambda count, code: count
            + (code == step.enters).cast("int")
            - (code == step.leaves).cast("int"),
        )
        next_state = build_state(
            counts,
            state.mass - removed + added,
            F.least(state.least, F.when(was_full, state.mass)),
        )
        return F.when(
            state.least <= (math.log2(window) - enough_bits) * window, state
        ).otherwise(next_state)

    initial_state = build_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
    )
    min_mass = F.aggregate(
        steps,
        initial_state,
        advance_window,
        lambda state: F.least(state.least, state.mass),
    )
    return F.when(
        F.length(candidate) >= window, F.round(math.log2(window) - min_mass / window, 9)
    )


def _evaluate_matches(
    detector: PatternDetector | EntropyDetector, detector_index: int
) -> Column:
    """Return each match's detector index, preceding gap, length and accepted flag.

    The running sum of gaps and lengths gives the match offsets in the text.
    """
    matches = F.col("matches")[detector_index]
    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
    evaluated_matches = F.zip_with(
        gaps,
        matches,
        lambda gap, match: F.struct(
            F.lit(detector_index).alias("detector"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            detector.accepts(match).alias("accepted"),
        ),
    )
    return F.when(F.size(matches) > 0, evaluated_matches).otherwise(F.array())
