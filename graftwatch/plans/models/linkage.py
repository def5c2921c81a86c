"""Record linkage for people who are enrolled under more than one patient id.

Each agreeing attribute adds a match weight in bits: -log2 of the probability that two random patients agree on it.
The weight of dates and measurements decreases with their difference, and a conflict incurs a penalty. The weights
are independent of the cohort size.

Two ids form a candidate pair if their agreeing attributes carry enough weight, whether the others are missing or in
conflict. Such ids always share a blocking key, since there is one for every minimal agreement pattern.

Identical profiles are deduplicated before the search. All profiles in a block are compared, with large blocks split
into tiles across tasks, so the result is the same as scoring every candidate pair.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import product, starmap
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graftwatch.functions.dates import parse_form_date
from graftwatch.functions.text import (
    parse_number,
    first_match,
    null_if_out_of_range,
    strip_leading_zeros,
)
from graftwatch.model import TRANSPLANT_DATE_FIELD
from graftwatch.operators.components import with_components
from graftwatch.operators.joins import join_skewed
from graftwatch.operators.rows import union_all, with_columns_evaluated_once
from graftwatch.plans.quality.enrolment_forms import (
    PLAUSIBLE_RANGES,
    extract_baseline_values,
)
from graftwatch.scratch import stage
from graftwatch.session import get_shuffle_partitions

# Maps the sex abbreviations in person files to the enrolment form's codes.
SEX_CODES = (("w", "1"), ("m", "2"))

# Earlier transplant dates are placeholders.
MIN_PLAUSIBLE_DATE = date(1950, 1, 1)

TOLERANCES = {"tx_date": 3, "height": 2, "weight": 2}
"""Differences in days, centimetres and kilograms that never count as a conflict."""

MERGE_BITS = 22.0
CONFLICT_BITS = 4.0

ID_DIGITS_BITS = 19.0
"""Match weight of ids that differ only in leading zeros. Enough to merge them if, say, the birth year also agrees."""

MIN_KEY_BITS = 12.0
"""Minimum agreement weight of a candidate pair. Sex and birth year alone, for example, fall below it."""

# Agreement a blocking key requires of an attribute: none, within the maximum gap, or exact.
ANY, NEAR, EQUAL = range(3)

# Profiles per tile of a block, and the bits by which each pass lowers the threshold. Neither affects the result.
TILE_SIZE = 1000
_WIDENING_BITS = 5.0

# At about a hundred blocking keys per profile, a task can sort this many profiles without spilling.
PROFILES_PER_TASK = 15_000

_ROUNDING_BITS = 1e-9
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


def build_linkage_profiles(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the most frequent plausible values for each patient id in the facts or ``get_latest_attributes``."""
    parsed_date = F.when(
        F.col("field_name").contains(TRANSPLANT_DATE_FIELD),
        parse_form_date(F.col("field_value")),
    )
    tx_date = F.when(parsed_date >= MIN_PLAUSIBLE_DATE, parsed_date)
    from_forms = extract_baseline_values(facts).select(
        "patient_id",
        tx_date.alias("tx_date"),
        *(F.rint(name).alias(name) for name in PLAUSIBLE_RANGES),
    )
    from_persons = persons.select(
        "patient_id",
        parse_number(F.col("postal_area")).alias("postal_area"),
        parse_number(first_match(F.lower("sex"), SEX_CODES, F.startswith)).alias("sex"),
        null_if_out_of_range(
            parse_number(F.col("birth_year")), *PLAUSIBLE_RANGES["birth_year"]
        ).alias("birth_year"),
    )
    combined = from_forms.unionByName(from_persons, allowMissingColumns=True).filter(
        F.col("patient_id").isNotNull()
    )
    modes = [
        F.mode(name, deterministic=True).alias(name)
        for name in combined.columns
        if name != "patient_id"
    ]
    return combined.groupBy("patient_id").agg(*modes)


def link_patients(
    profiles: DataFrame,
    merge_bits: float = MERGE_BITS,
    tolerances: Mapping[str, int] = TOLERANCES,
    rarity_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``patient_id`` with its ``person_id``, the first of the person's ``n_ids`` ids.

    All other columns of ``profiles`` are compared and must be numbers or dates. Ids that score at least
    ``merge_bits`` are merged into one person. Merged or not, each id reports its best candidate ``matched_id``, the
    ``agreeing`` attributes, the score ``evidence_bits``, and ``expected_strangers``: the expected number of equally
    strong chance matches in this cohort. Larger cohorts need a higher ``merge_bits`` to keep that number small.

    Args:
        rarity_from: Reference profiles for estimating the match weights, to keep scores stable across runs.
    """
    attributes = [name for name in profiles.columns if name != "patient_id"]
    epoch_days = {
        name: F.unix_date(name) for name, dtype in profiles.dtypes if dtype == "date"
    }
    profiles = stage(profiles.withColumns(epoch_days))
    # Values that differ by more than this are in conflict.
    max_gaps = {name: max(2 * tolerances.get(name, 0) - 1, 0) for name in attributes}
    weights = _bits_of_agreement(
        profiles if rarity_from is None else rarity_from.withColumns(epoch_days),
        max_gaps,
    )

    max_score = sum(
        F.when(F.col(name).isNotNull(), by_gap[0]).otherwise(0)
        for name, by_gap in weights.items()
    )
    eligible = profiles.filter(max_score >= min(merge_bits, MIN_KEY_BITS))
    deduplicated = stage(
        eligible.groupBy(*attributes).agg(F.max("patient_id").alias("patient_id"))
    )
    with _limit_codegen_method_size(profiles.sparkSession):
        matches, partners = _search_matches(deduplicated, weights, merge_bits)
    members = join_skewed(
        eligible, deduplicated.withColumnRenamed("patient_id", "seeker"), attributes
    )
    candidates = _build_candidate_pairs(
        profiles, stage(members.select("patient_id", "seeker")), partners
    )
    scored = stage(_with_evidence(stage(candidates), profiles, weights))

    symmetric_pairs = scored.unionByName(
        scored.withColumns({"high": F.col("low"), "low": F.col("high")})
    )
    best_matches = symmetric_pairs.groupBy(F.col("high").alias("patient_id")).agg(
        F.max(
            F.struct("evidence_bits", F.col("low").alias("matched_id"), "agreeing")
        ).alias("best")
    )
    edges = (
        scored.filter(F.col("evidence_bits") >= merge_bits)
        .select("high", "low")
        .union(matches)
    )
    components = with_components(
        profiles.select("patient_id"), "patient_id", edges, "person_id", "n_ids"
    )
    expected_false_matches = (
        profiles.count() / F.pow(2.0, "best.evidence_bits")
    ).alias("expected_strangers")
    return components.join(best_matches, "patient_id", "left").select(
        *components.columns,
        "best.matched_id",
        "best.agreeing",
        "best.evidence_bits",
        expected_false_matches,
    )


def enumerate_blocking_patterns(
    weights: Sequence[Sequence[float]], level: float
) -> list[tuple[int, ...]]:
    """Return every minimal agreement pattern that can reach ``level`` bits, given each attribute's weights by gap."""
    # Options per attribute: (grade, its maximum weight, the maximum weight of the next lower grade).
    grade_options = [
        (
            [(ANY, 0, 0), (NEAR, near[0], 0), (EQUAL, equal, near[0])]
            if near
            else [(ANY, 0, 0), (EQUAL, equal, 0)]
        )
        for equal, *near in weights
    ]
    patterns = []
    for combination in product(*grade_options):
        slack = sum(weight for _, weight, _ in combination) - level + _ROUNDING_BITS
        if slack >= 0 and all(
            grade == ANY or weight - lower > slack
            for grade, weight, lower in combination
        ):
            patterns.append(tuple(grade for grade, _, _ in combination))
    return patterns


def _bits_of_agreement(
    profiles: DataFrame, max_gaps: dict[str, int]
) -> dict[str, list[float]]:
    """Estimate the match weight, -log2 P(|a - b| <= gap), for each attribute and gap up to its maximum."""
    n = F.col("count").cast("double")

    def count_pairs_within(gap: int) -> Column:
        n_close = F.sum(n).over(
            Window.partitionBy("attribute").orderBy("value").rangeBetween(-gap, gap)
        )
        return (n * (n_close - 1)).alias(f"pairs_{gap}")

    gaps = range(max(max_gaps.values()) + 1)
    per_attribute = (
        profiles.select(*(F.col(name).cast("double") for name in max_gaps))
        .unpivot([], list(max_gaps), "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .count()
        .select("attribute", "count", *map(count_pairs_within, gaps))
        .groupBy("attribute")
        .agg(
            F.array(
                *(
                    -F.log2(
                        (F.sum(f"pairs_{gap}") + 1) / (F.sum(n) * (F.sum(n) - 1) + 1)
                    )
                    for gap in gaps
                )
            )
        )
    )
    weights = dict(per_attribute.collect())
    return {name: weights.get(name, [0.0])[: gap + 1] for name, gap in max_gaps.items()}


def _with_blocking_keys(
    profiles: DataFrame,
    weights: dict[str, list[float]],
    level: float,
    steps: Sequence[int],
) -> DataFrame:
    """Explode each profile into one ``key`` per blocking pattern whose required attributes are non-null.

    A ``NEAR`` value is shifted by each of ``steps`` times its maximum gap r, then binned into a grid of width 2r.
    The steps -1 and 1 therefore give the two cells that cover all values within r of it.
    """
    fields = [f"_{kind}_{name}" for kind in ("grade", "step") for name in weights]
    patterns = [
        dict(zip(fields, grades + offsets))
        for grades in enumerate_blocking_patterns(list(weights.values()), level)
        for offsets in product(*(steps if grade == NEAR else [0] for grade in grades))
    ]
    key_parts, has_required_values = [], F.lit(True)
    for name in weights:
        grade, step = F.col(f"_grade_{name}"), F.col(f"_step_{name}")
        cell = F.when(grade == EQUAL, F.col(name))
        if max_gap := len(weights[name]) - 1:
            cell = cell.when(
                grade == NEAR, F.floor((F.col(name) + step * max_gap) / (2 * max_gap))
            )
        key_parts += [grade, cell]
        has_required_values &= (grade == ANY) | F.col(name).isNotNull()
    schema = "array<struct<" + ", ".join(f"`{field}`: int" for field in fields) + ">>"
    exploded = profiles.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(patterns)), schema))
    ).filter(has_required_values)
    return exploded.select(*profiles.columns, F.xxhash64(*key_parts).alias("key"))


@contextmanager
def _limit_codegen_method_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip whole-stage codegen where a join and its scoring exceed the JVM's 8,000-byte JIT limit."""
    previous_limit = spark.conf.get(_HUGE_METHOD_LIMIT_CONF)
    spark.conf.set(_HUGE_METHOD_LIMIT_CONF, "8000")
    try:
        yield
    finally:
        spark.conf.set(_HUGE_METHOD_LIMIT_CONF, previous_limit)


def _search_matches(
    profiles: DataFrame, weights: dict[str, list[float]], merge_bits: float
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs that reach ``merge_bits``, and a few candidates per profile that include its best match.

    Both DataFrames have the columns ``(seeker, partner)``. Lower thresholds produce larger blocks, so each further
    pass only probes with the profiles whose best match may not have been found yet.
    """

    def get_best_matches(pairs: DataFrame) -> DataFrame:
        best = F.max(F.struct("evidence_bits", "partner")).alias("best")
        return stage(pairs.groupBy("seeker").agg(best).select("seeker", "best.*"))

    level = merge_bits
    matches = stage(
        _find_matching_pairs(
            profiles.withColumn("_least", F.lit(level)), profiles, weights, level
        ).distinct()
    )
    probes = profiles
    best_per_pass = [get_best_matches(matches)]
    max_score = sum(by_gap[0] for by_gap in weights.values())
    while level > MIN_KEY_BITS:
        best_scores = best_per_pass[-1].select(
            F.col("seeker").alias("patient_id"), F.col("evidence_bits").alias("_least")
        )
        scored_probes = (
            probes.drop("_least")
            .join(best_scores, "patient_id", "left")
            .fillna(-inf, "_least")
        )
        probes = scored_probes.filter(F.col("_least") < level)
        level = max(min(level, max_score) - _WIDENING_BITS, MIN_KEY_BITS)
        best_per_pass.append(
            get_best_matches(_find_matching_pairs(probes, profiles, weights, level))
        )
    pair_cols = ["seeker", "partner"]
    return matches.filter(F.col("seeker") > F.col("partner")).select(
        *pair_cols
    ), union_all(best_per_pass).select(*pair_cols)


def _find_matching_pairs(
    probes: DataFrame,
    profiles: DataFrame,
    weights: dict[str, list[float]],
    level: float,
) -> DataFrame:
    """Return ``(seeker, partner, evidence_bits)`` for the pairs that reach ``level`` before conflict penalties.

    A pair appears once per shared blocking key. Pairs that score below the probe's ``_least`` column are dropped.
    """

    def prepare_join_side(keyed: DataFrame, side: str, tile: Column) -> DataFrame:
        renames = {"patient_id": side} | {name: f"{side}_{name}" for name in weights}
        tiled = (
            join_skewed(keyed, hot_keys, ["key"], "left")
            .withColumn("tile", tile)
            .withColumnsRenamed(renames)
        )
        return tiled.repartition(n_partitions, "key", "tile")

    n_partitions = max(
        get_shuffle_partitions(profiles.sparkSession),
        profiles.count() // PROFILES_PER_TASK,
    )
    keyed_profiles = _with_blocking_keys(profiles, weights, level, [0])
    hot_keys = stage(
        keyed_profiles.groupBy("key")
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > TILE_SIZE)
    )
    n_tiles = F.coalesce(F.ceil(F.col("_size") / TILE_SIZE), F.lit(1))
    partner_side = prepare_join_side(
        keyed_profiles, "partner", F.pmod(F.xxhash64("patient_id"), n_tiles)
    )
    probe_side = prepare_join_side(
        _with_blocking_keys(probes, weights, level, [-1, 1]),
        "seeker",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)),
    )
    comparisons = [
        (F.col(f"seeker_{name}"), F.col(f"partner_{name}"), by_gap)
        for name, by_gap in weights.items()
    ]
    # Force a sort-merge join: the optimizer does not see that the keys multiply the rows, and would broadcast them.
    pairs = probe_side.join(partner_side.hint("merge"), ["key", "tile"])
    # Few pairs in a block reach the threshold, so filter on it in the join and fully score only those that pass.
    candidates = pairs.filter(
        (sum(starmap(_agreement_weight, comparisons)) >= level)
        & (F.col("seeker") != F.col("partner"))
    )
    scored = with_columns_evaluated_once(
        candidates,
        evidence_bits=sum(
            weight.otherwise(0.0) for weight in starmap(_match_weight, comparisons)
        ),
    )
    return scored.filter(F.col("evidence_bits") >= F.col("_least")).select(
        "seeker", "partner", "evidence_bits"
    )


def _build_candidate_pairs(
    profiles: DataFrame, members: DataFrame, partners: DataFrame
) -> DataFrame:
    """Pair each id with its profile's representative, the latter's partners, and ids equal up to leading zeros."""
    normalized_ids = profiles.select(
        "patient_id", strip_leading_zeros(F.col("patient_id")).alias("digits")
    )
    id_pairs = normalized_ids.join(
        normalized_ids.withColumnRenamed("patient_id", "partner"), "digits"
    ).drop("digits")
    similar_pairs = join_skewed(members, partners, ["seeker"]).drop("seeker")
    pairs = union_all(
        [members.withColumnRenamed("seeker", "partner"), similar_pairs, id_pairs]
    )
    pair_cols = [
        F.greatest(*pairs.columns).alias("high"),
        F.least(*pairs.columns).alias("low"),
    ]
    return (
        pairs.filter(F.col("patient_id") != F.col("partner"))
        .select(*pair_cols)
        .distinct()
    )


def _match_weight(one: Column, other: Column, by_gap: list[float]) -> Column:
    """Return the match weight of two attribute values: negative if they conflict, null if either is missing."""
    gap, max_gap = F.abs(one - other), len(by_gap) - 1
    weight = F.get(F.lit(by_gap), F.ceil(gap).cast("int")) if max_gap else by_gap[0]
    return F.when(gap > max_gap, -CONFLICT_BITS).when(
        one.isNotNull() & other.isNotNull(), weight
    )


def _agreement_weight(one: Column, other: Column, by_gap: list[float]) -> Column:
    """Return the ``_match_weight`` of two values if they agree and 0 otherwise, in as few operations as possible."""
    gap = F.abs(one - other)
    if len(by_gap) == 1:
        return F.when(gap <= 0, by_gap[0]).otherwise(0.0)
    return F.get(
        F.lit([*by_gap, 0.0]), F.ceil(F.least(gap, F.lit(len(by_gap)))).cast("int")
    )


def _with_evidence(
    pairs: DataFrame, profiles: DataFrame, weights: dict[str, list[float]]
) -> DataFrame:
    def prepare_join_side(side: str) -> DataFrame:
        return profiles.select(
            F.col("patient_id").alias(side), F.struct(*weights).alias(f"of_{side}")
        )

    evidence = {
        name: _match_weight(F.col("of_high")[name], F.col("of_low")[name], by_gap)
        for name, by_gap in weights.items()
    }
    same_digits = strip_leading_zeros(F.col("high")) == strip_leading_zeros(
        F.col("low")
    )
    evidence["id_digits"] = F.when(same_digits, ID_DIGITS_BITS)
    return (
        join_skewed(pairs, prepare_join_side("low"), ["low"])
        .join(prepare_join_side("high"), "high")
        .select(
            "high",
            "low",
            F.concat_ws(
                "+", *(F.when(weight >= 0, name) for name, weight in evidence.items())
            ).alias("agreeing"),
            sum(map(F.zeroifnull, evidence.values())).alias("evidence_bits"),
        )
    )
