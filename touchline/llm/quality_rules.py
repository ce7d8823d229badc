"""Judge documents by rules that vote, instead of by rules that must all pass.

Each rule looks at one signal and votes good, votes bad or abstains. No labels are needed: expectation-maximisation
learns from the agreement between rules how accurate each is on each class of documents (Dawid and Skene 1979), and a
document's quality is its posterior probability of being good. There is a class of bad documents for each kind of flaw;
a single one would settle on the commonest junk and learn to ignore the rules that catch the rest.

Documents are touched by built-in functions only, and the fit sees nothing but a count per pattern of votes.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import sieve
from touchline.llm.columns import (
    WHITESPACE_CHARS,
    ColumnStash,
    let,
    match_count,
    null_to_empty,
    expand_struct,
    split_words,
)
from touchline.workspace import scratch, stage

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# A closing mark that no letter or digit follows. The pattern jumps to the end of the line and works backwards.
_SENTENCE_END = r"(?s)\A(?>.*[.!?。！？\p{L}\p{N}])(?<=[.!?。！？])"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """Looks for one ``flaw``. It votes bad or good when an SQL condition on the signals holds, or else abstains."""

    flaw: str
    bad: str
    good: str

    def vote(self) -> Column:
        """The rule's vote on each row."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("fragment", bad=f"n_words < {MIN_WORDS}", good="n_words >= 50"),
    Rule(
        "fragment",
        bad="n_sentence_lines < 0.3 * n_lines",
        good="n_sentence_lines > 0.95 * n_lines",
    ),
    Rule(
        "fragment",
        bad="n_capitals > 0.5 * word_chars",
        good="n_capitals < 0.15 * word_chars",
    ),
    Rule("noise", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "noise",
        bad="n_non_letters > 0.3 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "noise",
        bad="n_letterless_words > 0.2 * n_words",
        good="n_letterless_words < 0.05 * n_words",
    ),
    Rule(
        "noise",
        bad="try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
        good="try_divide(word_chars, n_words) BETWEEN 3.5 AND 7",
    ),
    Rule(
        "repetition",
        bad="n_dup_lines > 0.4 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repetition",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "repetition",
        bad="n_stutters > 0.3 * n_words",
        good="n_stutters < 0.1 * n_words",
    ),
    Rule(
        "repetition",
        bad="n_distinct_words < pow(n_words, 0.78)",
        good="n_distinct_words > pow(n_words, 0.88)",
    ),
)


@dataclass(frozen=True)
class DocumentClass:
    """The share of the corpus in one class, and for each rule the share of its votes on that class that are bad."""

    share: float
    bad_rates: tuple[float, ...]

    def log_likelihoods(self) -> list[dict[int, float]]:
        """For each rule, the log probability of each vote. Abstaining says nothing."""
        return [
            {GOOD: math.log(1 - rate), ABSTAIN: 0.0, BAD: math.log(rate)}
            for rate in self.bad_rates
        ]


# The good class, followed by one class for each flaw.
type LabelModel = Sequence[DocumentClass]


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules look at, in one pass over ``text``. For a null or empty text all are 0.

    ``word_chars`` counts code points in words, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier
    one, ``n_sentence_lines`` those that end a sentence, ``n_stutters`` words equal to the word before, and
    ``n_repeat_words`` words in five-word windows that occur twice or more. Texts of any length are read whole, and no
    documents give no rows.
    """
    text = null_to_empty("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def signals(tokens: Column, hashes: Column, filled: Column) -> Column:
        previous = F.array_prepend(hashes, F.lit(None).cast("long"))
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": match_count(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(filled) - F.size(F.array_distinct(filled)),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": F.size(filled),
            "n_sentence_lines": F.size(
                F.filter(filled, lambda line: line.rlike(_SENTENCE_END))
            ),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_stutters": F.size(
                F.filter(
                    F.zip_with(hashes, previous, lambda a, b: a == b), lambda same: same
                )
            ),
            "n_letterless_words": match_count(
                text,
                rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])",
            ),
            "n_non_letters": match_count(text, rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
            "n_capitals": match_count(text, r"\p{Lu}"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def of_words(tokens: Column) -> Column:
        hashes = F.transform(tokens, lambda word: F.xxhash64(word))
        return let(
            hashes,
            lambda hashed: let(lines, lambda filled: signals(tokens, hashed, filled)),
        )

    return expand_struct(documents, let(split_words(text), of_words))


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit on the votes of all documents. One count per pattern is fetched, so 3 ** len(rules) rows at most."""
    counts = signals.groupBy(_rule_votes(rules).alias("votes")).count().collect()
    return estimate_accuracies(
        {tuple(votes): count for votes, count in sorted(counts)},
        [rule.flaw for rule in rules],
    )


def estimate_accuracies(
    patterns: Mapping[tuple[int, ...], int],
    flaws: Sequence[str],
    prior_share: float = 0.01,
    max_rounds: int = 500,
) -> LabelModel:
    """Expectation-maximisation on counts of vote patterns, given the flaw that each rule looks for.

    It starts from the belief that most documents are good and that a rule mostly spots its own flaw. That belief stays
    in the estimates with the weight of ``prior_share`` of the documents, and no rule may do worse than chance, so the
    classes keep their meaning in a corpus that lacks some of them.
    """
    kinds = sorted(set(flaws))
    beliefs = [DocumentClass(0.8, (0.02,) * len(flaws))]
    for kind in kinds:
        beliefs.append(
            DocumentClass(
                0.2 / len(kinds), tuple(0.7 if flaw == kind else 0.2 for flaw in flaws)
            )
        )
    total = sum(patterns.values())
    weight = max(1.0, prior_share * total)

    def refitted(belief: DocumentClass, members: Sequence[float]) -> DocumentClass:
        tallies = [Counter() for _ in flaws]
        for votes, size in zip(patterns, members):
            for tally, vote in zip(tallies, votes):
                tally[vote] += size
        rates = (
            (n[BAD] + weight * rate) / (n[BAD] + n[GOOD] + weight)
            for n, rate in zip(tallies, belief.bad_rates)
        )
        return DocumentClass(
            (sum(members) + weight * belief.share) / (total + weight), tuple(rates)
        )

    model = beliefs
    for _ in range(max_rounds):
        good, *flawed = map(refitted, beliefs, _expected_class_counts(model, patterns))
        good = replace(good, bad_rates=tuple(min(rate, 0.5) for rate in good.bad_rates))
        flawed = [
            replace(each, bad_rates=tuple(map(max, each.bad_rates, good.bad_rates)))
            for each in flawed
        ]
        earlier, model = model, [good, *flawed]
        if (
            max(
                math.dist(old.bad_rates, new.bad_rates)
                for old, new in zip(earlier, model)
            )
            < 1e-6
        ):
            return model
    _log.warning(
        "the accuracies of the rules had not settled after %d rounds", max_rounds
    )
    return model


def with_quality_prediction(
    signals: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``quality_probability``, ``base_failed`` and ``kept``.

    Whatever the votes, a document fails if it has under ten words, as null and empty texts do, or more than a fifth of
    them in repeated windows. Any other is kept if its probability reaches ``min_probability``; a tie is kept. Repeated
    rows get equal verdicts.
    """

    def joint(each: DocumentClass, votes: Column) -> Column:
        tables = [
            F.lit([table[BAD], table[ABSTAIN], table[GOOD]])
            for table in each.log_likelihoods()
        ]
        return each.share * F.exp(
            sum(table[votes[rule] - BAD] for rule, table in enumerate(tables))
        )

    probability = let(
        _rule_votes(rules),
        lambda votes: joint(model[0], votes)
        / sum(joint(each, votes) for each in model),
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    judged = signals.withColumns(
        {"quality_probability": probability, "base_failed": failed}
    )
    return judged.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that ``with_verdict`` keeps under a model fitted on all of them, with their own columns only.

    No text is shuffled: the rows that may be among the rejected ones are judged once more where they lie.
    """
    aside = ColumnStash(documents, "text")
    key = F.xxhash64("text")
    with scratch() as keep:
        signals = stage(
            with_signals(documents.select(key.alias("key"), "text")).drop("text")
        )
        model = fit_label_model(signals, rules)
        rejected = keep(
            with_quality_prediction(signals, model, rules)
            .filter(~F.col("kept"))
            .select("key")
            .distinct()
        )
    clear, suspects = sieve.split(aside.rows, key, rejected)
    cleared = with_quality_prediction(with_signals(suspects), model, rules).filter(
        "kept"
    )
    return aside.restore(clear).union(aside.restore(cleared))


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*[rule.vote() for rule in rules])


def _expected_class_counts(
    model: LabelModel, patterns: Mapping[tuple[int, ...], int]
) -> list[list[float]]:
    """For each class, how many of the documents of each pattern it is expected to hold."""
    joint = []
    for each in model:
        tables = each.log_likelihoods()
        joint.append(
            [
                each.share * math.exp(sum(map(dict.get, tables, votes)))
                for votes in patterns
            ]
        )
    scales = [
        count / sum(by_class) for count, by_class in zip(patterns.values(), zip(*joint))
    ]
    return [
        [probability * scale for probability, scale in zip(of_class, scales)]
        for of_class in joint
    ]


def _count_repeated_words(hashes: Column) -> Column:
    """How many words lie in a window that occurs twice or more, given the 64-bit hash of each word."""
    count = F.greatest(F.size(hashes) - WINDOW_WORDS + 1, F.lit(0))
    windows = F.arrays_zip(
        *[F.slice(hashes, first + 1, count) for first in range(WINDOW_WORDS)]
    )

    def repeated_places(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(ordered, i - 1)["hash"]) | (
                window["hash"] == F.get(ordered, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["place"])

    def covered(places: Column) -> Column:
        new_words = F.transform(
            places,
            lambda place, i: F.least(place - F.get(places, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, more: total + more)

    def in_repeats(keys: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                keys, lambda key, i: F.struct(key.alias("hash"), i.alias("place"))
            )
        )
        all_differ = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(all_differ, 0).otherwise(
            let(let(ordered, repeated_places), covered)
        )

    return let(F.transform(windows, lambda window: F.xxhash64(window)), in_repeats)
