"""Quality rules for documents, in built-in Spark functions only.

Besides simple limits on length and repetition, a document is compared with
what text of a language looks like: the shares of its character classes, and
the shares of the language's most common words. The Jensen-Shannon divergence
of these histograms from the nearest language's reference is near 0 for prose
and grows with shouting, strewn symbols, tables of figures and word salad.
Short texts are too noisy to compare and pass. So do texts with many letters
that no language with a reference uses, as far as their words are concerned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.running_places import spare_names

#: Shares in prose of: letters, capitals, digits, white space, punctuation, symbols.
CHARACTER_SHARES = (0.800, 0.020, 0.004, 0.160, 0.0155, 0.0005)
#: The most common words of each language: four very frequent ones, then twelve frequent ones.
COMMON_WORDS = {
    "de": ("der die und in", "den von zu das mit sich des auf für ist im dem"),
    "en": ("the of and to", "a in is that it for was on with as this by"),
    "es": ("de la que el", "en y los se las del un por con no una su"),
    "fr": ("de la le et", "les des en un du une que pour est dans qui par"),
    "it": ("di e che la", "il un a per è una in sono con non del le"),
    "nl": ("de het een en", "van in is dat op te met voor zijn aan er niet"),
    "pt": ("de a o que", "e do da em um para com não uma os no se"),
}
#: Letters of these languages.
KNOWN_LETTERS = "a-zA-ZäöüßÄÖÜáéíóúüñÁÉÍÓÚÑàâçèêëîïôùûœæÀÂÇÈÊËÎÏÔÙÛŒÆìòÌÒãõÃÕ"
#: A text with more other letters than this share is in a language without a reference.
MOST_OTHER_LETTERS = 0.02
#: Shares in prose of: the very frequent words, the frequent ones, all others.
WORD_SHARES = (0.14, 0.11, 0.75)

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Texts of fewer words are not compared with the references.
COMPARED_WORDS = 40
#: Most divergence, in bits, of the characters, and of characters and words together.
MOST_CHARACTER_DIVERGENCE = 0.06
MOST_DIVERGENCE = 0.10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def divergence(counts: list[Column], reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon divergence in bits of a histogram from a reference; null without counts."""

    def of(total: Column) -> Column:
        out = F.lit(0.0)
        for count, expected in zip(counts, reference, strict=True):
            share = F.try_divide(count, total)
            middle = (share + expected) / 2
            out += F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0) + expected * F.log2(expected / middle)
        return out / 2

    return let(sum(counts[1:], counts[0]).cast("double"), of)


def repeated_window_words(words: Column) -> Column:
    """Words inside a run of eight words that the text has twice or more."""

    def of_hashes(hashes: Column) -> Column:
        def covered(runs: Column) -> Column:
            size = F.size(runs)
            twins = F.filter(
                F.transform(
                    runs,
                    lambda run, k: F.when(
                        ((k > 0) & (run["hash"] == F.get(runs, k - 1)["hash"]))
                        | ((k < size - 1) & (run["hash"] == F.get(runs, k + 1)["hash"])),
                        run["place"],
                    ),
                ),
                lambda place: place.isNotNull(),
            )

            def lengths(places: Column) -> Column:
                # a run counts up to where the next one begins
                steps = F.transform(
                    places, lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW_WORDS)))
                )
                return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

            return let(F.array_sort(twins), lengths)

        runs = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(runs), covered)).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(starts, lambda k: F.xxhash64(*(F.get(words, k + n) for n in range(WINDOW_WORDS))))
    return F.when(F.size(words) > WINDOW_WORDS, let(hashes, of_hashes)).otherwise(0).cast("bigint")


def _signs(text: Column) -> Column:
    """Capitals, digits, punctuation and symbols, counted in what is left without other letters and white space."""

    def of(rest: Column) -> Column:
        def count(characters: str) -> Column:
            return F.length(rest) - F.length(F.regexp_replace(rest, characters, ""))

        return F.struct(
            count(r"\p{Lu}+").alias("capitals"),
            count(r"[0-9]+").alias("digits"),
            count(r"[.,;:!?'\"()\-]+").alias("marks"),
            count(r"[#*$%&|<>]+").cast("bigint").alias("symbols"),
        )

    return let(F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\s]+", ""), of)


def _word_facts(words: Column) -> Column:
    everything = sorted({w for pair in COMMON_WORDS.values() for part in pair for w in part.split()})

    def count_of(common: Column, listed: list[str]) -> Column:
        return F.size(F.filter(common, lambda w: w.isin(listed)))

    def by_language(common: Column) -> Column:
        found = []
        for parts in COMMON_WORDS.values():
            counts = [count_of(common, part.split()) for part in parts]
            found.append(divergence([*counts, F.size(words) - counts[0] - counts[1]], WORD_SHARES))
        return F.least(*found)

    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        repeated_window_words(words).alias("n_repeat_words"),
        let(F.filter(words, lambda w: w.isin(everything)), by_language).alias("word_divergence"),
    )


def quality_facts(docs: DataFrame) -> DataFrame:
    """Add what the rules look at, and their verdict, to each document.

    ``docs`` has ``text``. New columns, in place of old ones of these names:
    ``n_words`` (runs of anything but ASCII white space), ``word_chars`` (their
    characters), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in eight-word runs
    that occur twice or more), ``character_divergence`` and ``word_divergence``
    in bits (null without words), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them repeated.
    ``kept``: not failed, and no divergence above its limit. The words of a text
    in a language without a reference do not count. Null and empty texts have no
    words and fail. An empty table gives no rows.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = docs.drop(*new, "character_divergence", "word_divergence", "base_failed", "kept")
    facts, signs, repeats = spare_names(docs, "word_facts", "signs", "repeated_lines")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumns(
        {
            facts: let(words, _word_facts),
            signs: _signs(text),
            repeats: let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        }
    )
    sign = F.col(signs)
    size = F.length(text)
    spaces = size - F.col(facts)["word_chars"]
    others = [sign["capitals"], sign["digits"], spaces, sign["marks"], sign["symbols"]]
    characters = divergence([size - sum(others[1:], others[0]), *others], CHARACTER_SHARES)
    rows = rows.select(
        *docs.columns,
        F.col(facts)["n_words"].alias("n_words"),
        F.col(facts)["word_chars"].alias("word_chars"),
        sign["symbols"].alias("n_symbols"),
        F.col(repeats).cast("bigint").alias("n_dup_lines"),
        F.col(facts)["n_repeat_words"].alias("n_repeat_words"),
        characters.alias("character_divergence"),
        F.col(facts)["word_divergence"].alias("word_divergence"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # few texts get as far as their letters
    other_letters = F.length(F.regexp_replace("text", rf"[{KNOWN_LETTERS}\P{{L}}]+", ""))
    strange = (F.col("character_divergence") > MOST_CHARACTER_DIVERGENCE) | (
        (F.col("character_divergence") + F.col("word_divergence") > MOST_DIVERGENCE)
        & (other_letters <= MOST_OTHER_LETTERS * F.col("word_chars"))
    )
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ~(F.coalesce(strange, F.lit(False)) & (F.col("n_words") >= COMPARED_WORDS))
    )
