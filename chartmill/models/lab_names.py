"""Map abbreviated, misspelt or reworded lab test names to a standard name.

Candidates are generated from spelling and scored on result distributions. A name is a candidate
variant of a more frequent name if it is a prefix of it, adds leading or trailing words, differs
only in word order or punctuation, or is one edit away. Each relation is an equi-join on blocking
keys, which avoids an all-pairs comparison. A candidate is accepted only if the more frequent
test's distribution explains its results better than a separate distribution does. This also
resolves ambiguous abbreviations.

Related but distinct tests, such as FLU A and FLU B, also have similar results. They differ by a
short label or a number and have similar frequencies, so both signals count against a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.parsing import parse_number
from chartmill.functions.spelling import one_edit_keys
from chartmill.functions.text import normalize_code, strip
from chartmill.layout import LABS
from chartmill.models.training import model_path
from chartmill.operators.graphs import find_terminal_nodes
from chartmill.operators.joins import lookup
from chartmill.plans.cleaning import standardize_labs
from chartmill.scratch import materialize
from chartmill.sinks.tables import write_table
from chartmill.sources.extracts import read_entity

# Odds that two equally frequent names with similar results are distinct tests, when one adds whole
# words and when they differ by a one-letter label. The latter is divided by the label length cubed.
_DISTINCT_TEST_ODDS_ADDED_WORDS = 4
_DISTINCT_TEST_ODDS_LABEL = 90
# Prior log odds that a candidate is a variant, before its results are considered.
_PRIOR_LOG_ODDS = 1.5
# Pseudocount used to smooth each test's distribution towards the global distribution.
_SMOOTHING_PSEUDOCOUNT = 10
# Numbers are binned on a logarithmic scale that is linear around zero, about 20% per bin.
_BINS_PER_LOG_UNIT = 5


def harmonize_names(labs: DataFrame) -> DataFrame:
    """Map each `test_name` in standardised `labs` to its `standard_name`.

    `results` is the name's row count, `relation` is the type of spelling difference, and
    `confidence` scores the match. The last two are null for a name that maps to itself, ignoring
    surrounding whitespace.
    """
    result_counts = (
        labs.filter("test_name IS NOT NULL")
        .groupBy("test_name", _result_bin(F.col("test_value")).alias("bin"))
        .agg(F.count("*").alias("results"))
        .withColumn("name", strip("test_name"))
    )
    result_counts = materialize(result_counts, "result-tallies")
    histograms = result_counts.groupBy("name", "bin").agg(
        F.sum("results").alias("results")
    )
    name_counts = result_counts.groupBy("name").agg(F.sum("results").alias("results"))

    matches = materialize(
        _select_best_match(
            _score_candidates(_find_candidate_names(name_counts), histograms)
        ),
        "name-choices",
    )
    standard_names = find_terminal_nodes(
        matches.selectExpr("name AS node", "standard AS target")
    )
    mapping = matches.join(standard_names.toDF("name", "standard_name"), "name")
    raw_name_counts = result_counts.groupBy("test_name", "name").agg(
        F.sum("results").alias("results")
    )
    return lookup(raw_name_counts, mapping, ["name"]).selectExpr(
        "test_name",
        "coalesce(standard_name, name) AS standard_name",
        "results",
        "relation",
        "confidence",
    )


def lab_name_harmonization(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn and save a mapping from every test name in the lab extract to its standard name."""
    mapping = harmonize_names(standardize_labs(read_entity(spark, input_dir, LABS)))
    return write_table(mapping, model_path(spark, output_dir, "lab_names"))


def _result_bin(value: Column) -> Column:
    """Bin a result by numeric magnitude or as POSITIVE/NEGATIVE; return null for anything else."""
    numeric_bin = F.floor(F.asinh(parse_number(value) * 10) * _BINS_PER_LOG_UNIT).cast(
        "string"
    )
    text_result = normalize_code(value)
    return F.coalesce(
        numeric_bin, F.when(text_result.isin("POSITIVE", "NEGATIVE"), text_result)
    )


def _tokenize_name(col_name: str) -> Column:
    return F.array_remove(F.split(col_name, r"[^\p{L}\p{N}]+"), "")


def _find_candidate_names(name_counts: DataFrame) -> DataFrame:
    """Pair each `name` with every more frequent `standard` name that shares a blocking key."""
    tokenized = (
        name_counts.withColumn("words", _tokenize_name("name"))
        .selectExpr("*", "array_join(words, ' ') AS text")
        .filter("text != ''")
    )
    full_name_key = F.expr("array(xxhash64(text))")
    sorted_words_key = F.expr("array(xxhash64(array_sort(words)))")
    edit_keys = F.transform(one_edit_keys(F.col("text")), lambda key: F.xxhash64(key))
    prefix_keys = F.expr(
        "transform(sequence(1, length(text)), n -> xxhash64(left(text, n)))"
    )
    edge_ngram_keys = F.expr("""flatten(transform(sequence(1, size(words)), n -> array(
            xxhash64(array_join(slice(words, 1, n), ' ')),
            xxhash64(array_join(slice(words, -n, n), ' '))
        )))""")
    # (variant keys, standard keys) for each relation, ordered from closest to loosest match.
    relations = {
        "reworded": (sorted_words_key, sorted_words_key),
        "shortened": (full_name_key, prefix_keys),
        "extended": (edge_ngram_keys, full_name_key),
        "misspelt": (edit_keys, edit_keys),
    }

    def explode_blocking_keys(side: int) -> DataFrame:
        key_arrays = F.posexplode(F.array(*(keys[side] for keys in relations.values())))
        ranked_keys = tokenized.select(
            "name", "results", key_arrays.alias("rank", "keys")
        )
        return ranked_keys.selectExpr("name", "results", "rank", "explode(keys) AS key")

    standard_keys = materialize(
        explode_blocking_keys(1).toDF("standard", "standard_results", "rank", "key"),
        "keys",
    )
    is_more_frequent = F.expr("(standard_results, name) > (results, standard)")
    return (
        lookup(
            explode_blocking_keys(0),
            standard_keys,
            ["rank", "key"],
            "inner",
            where=is_more_frequent,
        )
        .groupBy(
            "name", "standard", "standard_results", F.expr("results AS name_results")
        )
        .agg(F.get(F.lit(list(relations)), F.min("rank")).alias("relation"))
    )


def _score_candidates(candidates: DataFrame, histograms: DataFrame) -> DataFrame:
    """Add each pair's result distribution `fit` and the `log_odds` that it is the same test.

    `fit` is the log Bayes factor of a shared Dirichlet-multinomial model against one per name.
    """
    binned = histograms.filter("bin IS NOT NULL")
    total_count = binned.select(F.sum("results")).scalar()
    bin_totals = binned.groupBy("bin").agg(F.sum("results").alias("all_in_bin"))
    pseudocount = _SMOOTHING_PSEUDOCOUNT * F.col("all_in_bin") / total_count
    observed = lookup(binned, bin_totals, ["bin"]).withColumn("imagined", pseudocount)
    paired_bins = lookup(
        lookup(candidates, observed, ["name"]),
        binned.toDF("standard", "bin", "in_bin"),
        ["standard", "bin"],
    )
    candidate_gains = paired_bins.groupBy(*candidates.columns).agg(
        F.sum(_log_likelihood_gain(F.col("imagined"), "in_bin", "results")).alias(
            "in_bins"
        ),
        F.sum("results").alias("results"),
    )
    standard_totals = binned.groupBy(F.col("name").alias("standard")).agg(
        F.sum("results").alias("known")
    )
    log_normalizer = _log_likelihood_gain(
        F.lit(_SMOOTHING_PSEUDOCOUNT), "known", "results"
    )
    scored = lookup(candidate_gains, standard_totals, ["standard"])
    scored = scored.withColumn(
        "fit", F.coalesce(F.col("in_bins") - log_normalizer, F.lit(0))
    )
    unrelated_odds = F.exp(
        F.least(F.greatest(-_PRIOR_LOG_ODDS - F.col("fit"), F.lit(-50)), F.lit(50))
    )
    return scored.withColumn("log_odds", -F.log(unrelated_odds + _distinct_test_odds()))


def _log_likelihood_gain(
    pseudocount: Column, known_count_col: str, new_count_col: str
) -> Column:
    """Compute the log-likelihood gain of new counts given known counts in a Polya urn model."""

    def log_gamma(x: Column) -> Column:
        """Approximate log-gamma up to a constant. Stirling's series is taken at x + 2 for accuracy."""
        return (x + 1.5) * F.log(x + 2) - x + 1 / (12 * (x + 2)) - F.log(x * (x + 1))

    def log_rising_factorial(start: Column) -> Column:
        return log_gamma(start + F.col(new_count_col)) - log_gamma(start)

    return log_rising_factorial(
        pseudocount + F.coalesce(known_count_col, F.lit(0.0))
    ) - log_rising_factorial(pseudocount.cast("double"))


def _distinct_test_odds() -> Column:
    """Estimate from spelling and frequency the odds of distinct tests with similar results."""
    name_words = _tokenize_name("name")
    standard_words = _tokenize_name("standard")
    added = F.array_except(name_words, standard_words)
    removed = F.array_except(standard_words, name_words)
    name_digits, standard_digits = (
        F.regexp_replace(col_name, r"\D", "") for col_name in ("name", "standard")
    )
    label_length = F.when(
        name_digits == standard_digits, F.length(F.array_join(removed, ""))
    ).otherwise(1)
    spelling_odds = (
        F.when(F.size(added) + F.size(removed) == 0, 0)
        .when(F.size(added) * F.size(removed) == 0, _DISTINCT_TEST_ODDS_ADDED_WORDS)
        .otherwise(_DISTINCT_TEST_ODDS_LABEL / F.pow(label_length, 3))
    )
    return spelling_odds * F.col("name_results") / F.col("standard_results")


def _select_best_match(scored: DataFrame) -> DataFrame:
    """Select the most likely standard name for each name.

    Confidence is split among competing candidates according to their odds and frequency.
    """
    plausible = scored.filter("log_odds > 0").selectExpr(
        "*", "fit + ln(standard_results) AS score"
    )
    best_matches = plausible.groupBy("name").agg(
        F.expr("max(struct(score, standard, relation, log_odds)) AS best")
    )
    return (
        lookup(plausible, best_matches, ["name"], "inner")
        .groupBy("name", "best")
        .agg(F.expr("sum(exp(score - best.score)) AS rivalry"))
        .selectExpr(
            "name",
            "best.standard",
            "best.relation",
            "1 / (rivalry + exp(-best.log_odds)) AS confidence",
        )
    )
