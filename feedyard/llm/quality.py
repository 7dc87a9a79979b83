"""Quality of documents by weak supervision.

Rules look at a text's measures and vote for or against it, or abstain.  How
far each rule can be trusted is not given but estimated from where rules meet:
expectation-maximisation finds how often each is right, such that their votes
over the whole corpus are most likely.  A document is kept by the posterior
probability that it is good, so a rule that others often contradict does not
reject it alone, and several weak doubts can.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.text import WORD, documents, kept

#: Words in a window that counts as repeated text.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
#: Words that running text of a language can't do without; Chinese and Japanese ones count anywhere.
FUNCTION_WORDS = (
    "the of and to in is that it for was with as on at by a an from this are be or not their "
    "der die und das ist nicht ein zu den mit von für auf le la les et des est une un dans que pour qui sur "
    "el los las y del en una por con se de"
).split()
FUNCTION_WORD = rf"(?i)(?<!\S)(?:{'|'.join(FUNCTION_WORDS)})(?!\S)|[的了是在のはをにが]"
#: An end of a sentence that another one follows, or one of Chinese or Japanese.
SENTENCE_END = r"\p{L}[.!?]\s+(?=\p{L})|[。！？]"
#: Fewer words, or a larger share in repeated windows, fail whatever the votes.
LEAST_WORDS = 20
MOST_REPEATED = 0.3
#: Least posterior probability of a document that is kept.
THRESHOLD = 0.5
ROUNDS = 12
#: How often a rule is right, as far as is known before any votes.
TRUST = 0.9

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts", "n_function_words", "n_sentences")


def _neighbours(codes: str | Column, step: int) -> Column:
    """Codes of the pairs of entries that stand ``step`` apart."""
    left = F.greatest(F.size(codes) - step, F.lit(0))
    return F.zip_with(F.slice(codes, 1, left), F.slice(codes, 1 + step, left), lambda a, b: F.xxhash64(a, b))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``_measures`` of counts over the whole of ``text``.

    Words that lie in a window of 8 words found twice or more in the text count
    as repeated, the first window's included.  Codes of single words are joined
    to codes of two, four and eight.  Only texts with a repeated window sort theirs.
    Null is a text without words.
    """
    row = F.struct("*").alias("_row")
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(
        row,
        F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.regexp_count(whole, F.lit(SYMBOLS)).alias("_symbols"),
        F.regexp_count(whole, F.lit("!!")).alias("_shouts"),
        F.regexp_count(whole, F.lit(FUNCTION_WORD)).alias("_functions"),
        F.regexp_count(whole, F.lit(SENTENCE_END)).alias("_sentences"),
        lines.alias("_lines"),
    )
    coded = counted.select(
        "_row",
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        "_symbols",
        "_shouts",
        "_functions",
        "_sentences",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dups"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_codes"),
    )
    for step in (1, 2, 4):
        coded = coded.withColumn("_codes", _neighbours("_codes", step))
    repeats = F.size(F.array_distinct("_codes")) < F.size("_codes")
    placed = F.transform("_codes", lambda code, i: F.struct(code.alias("code"), i.alias("at")))
    ordered = coded.withColumn("_ordered", F.when(repeats, F.sort_array(placed)))

    def again(entry: Column, i: Column) -> Column:
        before, after = F.get("_ordered", i - 1)["code"], F.get("_ordered", i + 1)["code"]
        return F.coalesce(entry["code"] == before, F.lit(False)) | F.coalesce(entry["code"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_ordered", again), lambda entry: entry["at"]))
    found = ordered.withColumn("_starts", starts)
    covered = F.transform(
        "_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))
    )
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
    values = ("_n", "_chars", "_symbols", "_dups", repeated, "_shouts", "_functions", "_sentences")
    columns = [F.col(v) if isinstance(v, str) else v for v in values]
    measures = F.struct(*[c.cast("long").alias(name) for c, name in zip(columns, MEASURES)])
    # As a one-row generator, the measures are not computed again for each use in a later filter.
    return found.select("_row", F.explode(F.array(measures)).alias("_measures"))


def rule_votes(measures: str = "_measures") -> dict[str, Column]:
    """1 for a good text, -1 against it, 0 to abstain, by rule.

    Most rules know one fault and abstain without it; plain prose speaks for a text.
    Function words and the length of sentences speak for or against it whatever its faults.
    """
    m = {name: F.col(f"{measures}.{name}") for name in MEASURES}
    words = F.greatest(m["n_words"], F.lit(1))
    mean_length = m["word_chars"] / words
    rare_marks = (m["n_symbols"] < 0.02 * words) & (m["n_shouts"] < 0.02 * words)
    faults = {
        "too_short": m["n_words"] < LEAST_WORDS,
        "word_length": (mean_length < 2.5) | (mean_length > 12),
        "symbols": m["n_symbols"] > 0.2 * words,
        "shouting": m["n_shouts"] > 0.2 * words,
        "repeated_words": m["n_repeat_words"] > MOST_REPEATED * words,
        "repeated_lines": m["n_dup_lines"] > 0.03 * words,
    }
    votes = {rule: F.when(fault, -1).otherwise(0) for rule, fault in faults.items()}
    prose = mean_length.between(3, 10) & rare_marks & (m["n_repeat_words"] < 0.1 * words)
    functions, sentences = m["n_function_words"], m["n_sentences"]
    usual_length = (sentences > 0) & m["word_chars"].between(10 * sentences, 150 * sentences)
    return votes | {
        "prose": F.when(prose, 1).otherwise(0),
        "function_words": F.when(functions >= 0.1 * words, 1).when(functions < 0.05 * words, -1).otherwise(0),
        "sentences": F.when(usual_length, 1).when(m["word_chars"] > 400 * sentences, -1).otherwise(0),
    }


def posterior(trust: Mapping[str, float]) -> Column:
    """Probability that a document with these vote columns is good, if rules are right as often as in ``trust``."""
    odds = sum((F.col(rule) * math.log(right / (1 - right)) for rule, right in trust.items()), start=F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, rules: Sequence[str], rounds: int = ROUNDS) -> dict[str, float]:
    """How often each rule is right, by expectation-maximisation over all rows of ``votes``.

    ``votes`` has a column of -1, 0 or 1 per rule.  Its rows are first counted by
    how the rules voted: at most 3 to the power of the number of rules.  Each
    round is one sum over those counts.  A rule starts with ``TRUST``, and keeps
    it where it only votes alone.
    """
    patterns = kept(votes.groupBy(*rules).agg(F.count("*").alias("n")), "vote_patterns").coalesce(1)
    trust = dict.fromkeys(rules, TRUST)
    for _ in range(rounds):
        good = posterior(trust)
        sums = []
        for rule in rules:
            right = F.when(F.col(rule) > 0, good).when(F.col(rule) < 0, 1 - good)
            sums += [F.sum(F.col("n") * right).alias(f"{rule}_right"), F.sum(F.when(F.col(rule) != 0, F.col("n"))).alias(rule)]
        total = {name: value or 0 for name, value in patterns.agg(*sums).first().asDict().items()}
        # One more vote with the first trust keeps every rate between 0 and 1.
        trust = {rule: (total[f"{rule}_right"] + TRUST) / (total[rule] + 1) for rule in rules}
    return trust


def base_failed(measures: str = "_measures") -> Column:
    words = F.col(f"{measures}.n_words")
    return (words < LEAST_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > 100 * MOST_REPEATED * words)


def _judged(measured: DataFrame, trust: Mapping[str, float]) -> DataFrame:
    voted = measured.withColumns(rule_votes())
    judged = voted.withColumn("_posterior", posterior(trust)).withColumn("_failed", base_failed())
    return judged.withColumn("_kept", ~F.col("_failed") & (F.col("_posterior") >= THRESHOLD))


def _trust(measured: DataFrame) -> dict[str, float]:
    votes = rule_votes()
    return estimate(measured.select(*[vote.alias(rule) for rule, vote in votes.items()]), list(votes))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether its posterior quality keeps it."""
    measured = kept(with_measures(documents(spark, data_dir)).select("_row.doc_id", "_measures"), "text_measures")
    judged = _judged(measured, _trust(measured))
    shown = [F.col(f"_measures.{name}") for name in MEASURES[:5]]
    return judged.select(
        "doc_id", *shown, F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"),
        F.col("_posterior").alias("quality"),
    )


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents whose quality keeps them, columns unchanged."""
    # The votes are counted over all rows before any is judged, so what was measured is written in between.
    measured = kept(with_measures(docs), "measured_documents")
    return _judged(measured, _trust(measured)).where("_kept").select("_row.*")
