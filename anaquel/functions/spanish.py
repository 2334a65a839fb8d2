"""Spanish full-text analysis: stop words, stemming and search vectors.

Stemming follows version 2 of the Snowball Spanish algorithm (Porter, 2001), where each step removes
the longest matching suffix within a region of the word. The text is reversed so that every suffix
directly follows a space, which lets one regular expression stem all words in a single pass in the
JVM. The patterns below therefore match from the end of a word to its start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from itertools import groupby

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from anaquel.functions.text import spaced_tokens, split_tokens

# Snowball suffixes, grouped by the step that removes them.
_PRONOUNS = "me se sela selo selas selos la le lo las les los nos"
_FORMS_WITH_PRONOUN = "iéndo ándo ár ér ír ando iendo ar er ir"
_STANDARD_ENDINGS = """
    anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas
    amiento amientos imiento imientos"""
_AGENT_ENDINGS = "adora ador ación adoras adores aciones ante antes ancia ancias"
_Y_VERB_ENDINGS = "ya ye yan yen yeron yendo yo yó yas yes yais yamos"
_E_VERB_ENDINGS = "en es éis emos"
_VERB_ENDINGS = """
    arían arías arán arás aríais aría aréis aríamos aremos ará aré
    erían erías erán erás eríais ería eréis eríamos eremos erá eré
    irían irías irán irás iríais iría iréis iríamos iremos irá iré
    aba ada ida ía ara iera ad ed id ase iese aste iste an aban ían aran ieran asen iesen aron
    ieron ado ido ando iendo ió ar er ir as abas adas idas ías aras ieras ases ieses ís áis abais
    íais arais ierais aseis ieseis asteis isteis ados idos amos ábamos íamos imos áramos iéramos
    iésemos ásemos"""

_VOWEL = "[aeiouáéíóúü]"
_OTHER = "[^aeiouáéíóúü ]"
# Lookaheads asserting that the matched suffix lies within Snowball region R1, R2 or RV.
_IN_R1 = f"(?={_VOWEL}*+{_OTHER}++{_VOWEL})"
_IN_R2 = f"(?={_VOWEL}*+{_OTHER}++{_VOWEL}++{_OTHER}++{_VOWEL})"
_IN_RV = f"(?=[^ ]*(?:{_VOWEL}{_OTHER}+[^ ]|{_OTHER}{_VOWEL}{{2,}}|[^ ]{_VOWEL}{_OTHER})(?![^ ]))"


def _longest_match_pattern(words: Iterable[str]) -> str:
    """Build a longest-match regex, structured as a trie so that mismatches fail fast."""
    sorted_words = sorted(set(words), reverse=True)
    branches = [
        first_char and first_char + _longest_match_pattern(word[1:] for word in group)
        for first_char, group in groupby(sorted_words, lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _reversed_suffix_pattern(suffixes: str) -> str:
    return f"(?:{_longest_match_pattern(suffix[::-1] for suffix in suffixes.split())})"


# Only the first matching rule is applied. The verb suffix before an attached pronoun would
# always be removed in the next step, so both are removed together.
_SUFFIX_RULES = [
    f"{_reversed_suffix_pattern(_PRONOUNS)}(?:{_reversed_suffix_pattern(_FORMS_WITH_PRONOUN)}|{_reversed_suffix_pattern('yendo')}(?=u)){_IN_RV}",
    f"{_reversed_suffix_pattern('amente')}{_IN_R1}(?:{_reversed_suffix_pattern('ativ iv os ic ad')}{_IN_R2})?",
    f"{_reversed_suffix_pattern('mente')}{_reversed_suffix_pattern('ante able ible')}?{_IN_R2}",
    f"{_reversed_suffix_pattern(_STANDARD_ENDINGS)}{_IN_R2}",
    f"{_reversed_suffix_pattern(_AGENT_ENDINGS)}{_reversed_suffix_pattern('ic')}?{_IN_R2}",
    f"{_reversed_suffix_pattern('idad idades')}{_reversed_suffix_pattern('abil ic iv')}?{_IN_R2}",
    f"{_reversed_suffix_pattern('iva ivo ivas ivos')}{_reversed_suffix_pattern('at')}?{_IN_R2}",
    f"{_reversed_suffix_pattern('ía ías')}(?={_reversed_suffix_pattern('log')}{_IN_R2})",
    f"{_reversed_suffix_pattern('ción ciones')}(?=u{_IN_R2})",
    f"{_reversed_suffix_pattern(_Y_VERB_ENDINGS)}(?=u){_IN_RV}",
    f"{_reversed_suffix_pattern(_E_VERB_ENDINGS)}(?={_reversed_suffix_pattern('gu')}){_IN_RV}u",
    f"{_reversed_suffix_pattern(_E_VERB_ENDINGS + _VERB_ENDINGS)}{_IN_RV}",
]
_RESIDUAL_RULES = [
    f"{_reversed_suffix_pattern('os a o á í ó')}{_IN_RV}",
    f"{_reversed_suffix_pattern('e é')}(?:u(?=g))?{_IN_RV}",
]


def stem(words: Column, excluded_words: Iterable[str] = ()) -> Column:
    """Stem space-separated lowercase words. Remove ``excluded_words`` but keep their separators."""
    rules = [
        f"{_reversed_suffix_pattern(' '.join(excluded_words))}(?![^ ])",
        *_SUFFIX_RULES,
    ]
    reversed_text = F.reverse(F.concat(words, F.lit(" ")))
    # The only suffix replacement: "encia" becomes "ente", whose final "e" is then always removed.
    reversed_text = F.regexp_replace(
        reversed_text, f" {_reversed_suffix_pattern('encia encias')}{_IN_R2}", " tne"
    )
    suffix_pattern = f" (?>{'|'.join(rules)}|)(?>{'|'.join(_RESIDUAL_RULES)}|)"
    stems = F.reverse(
        F.substr(F.regexp_replace(reversed_text, suffix_pattern, " "), F.lit(2))
    )
    for accented, unaccented in zip("áéíóú", "aeiou"):
        stems = F.replace(stems, F.lit(accented), F.lit(unaccented))
    return stems


@cache
def stop_words() -> tuple[str, ...]:
    """Return the 313 Snowball Spanish stop words bundled with Spark."""
    return tuple(StopWordsRemover.loadDefaultStopWords("spanish"))


def token_lexemes(text: Column | str) -> Column:
    """Map each token to its stem. Stop words become null and tokens with digits are unchanged."""

    def to_lexeme(token: Column, stemmed: Column) -> Column:
        keep_original = (token == stemmed) | token.rlike(r"\p{Nd}")
        return F.when(stemmed != "", F.when(keep_original, token).otherwise(stemmed))

    def tokens_to_lexemes(words: Column) -> Column:
        return F.zip_with(
            split_tokens(words), split_tokens(stem(words, stop_words())), to_lexeme
        )

    return bind(spaced_tokens(text), tokens_to_lexemes)


def lexeme_sequence(text: Column | str) -> Column:
    """Return the lexemes of a text in order, including duplicates."""
    return F.array_compact(token_lexemes(text))


def distinct_lexemes(text: Column | str) -> Column:
    """Return the distinct lexemes of a text in order of first occurrence."""
    return F.array_distinct(lexeme_sequence(text))


def search_vector(text: Column | str) -> Column:
    """Return the distinct lexemes in code point order, each with its 1-based token positions."""
    positioned_lexemes = F.transform(
        token_lexemes(text),
        lambda x, i: F.struct(x.alias("lexeme"), (i + 1).alias("position")),
    )
    occurrences = F.sort_array(
        F.filter(positioned_lexemes, lambda x: x["lexeme"].isNotNull())
    )
    return bind(occurrences, _group_positions_by_lexeme)


def _group_positions_by_lexeme(uses: Column) -> Column:
    """Group sorted (lexeme, position) pairs into one entry per lexeme in linear time."""

    def get_run_end(occurrence: Column, i: Column) -> Column:
        return F.when(
            ~occurrence["lexeme"].eqNullSafe(F.get(uses, i + 1)["lexeme"]), i + 1
        )

    def build_entries(run_ends: Column) -> Column:
        def build_entry(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            positions = F.slice(uses, start + 1, end - start)["position"]
            return F.struct(
                uses[start]["lexeme"].alias("lexeme"), positions.alias("positions")
            )

        return F.transform(run_ends, build_entry)

    return bind(F.array_compact(F.transform(uses, get_run_end)), build_entries)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if nested lambdas reference it."""
    return F.transform(F.array(value), func)[0]
