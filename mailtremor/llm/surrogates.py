"""Replacing personal data by made-up values of the same kind, using only built-in functions.

A surrogate is derived from a secret and the value, so it is the same wherever the value occurs and
however it is written there. Surrogates are then checked against each other and against all the real
values of the corpus, and drawn again until two different values never share one and none is real.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    asc_nulls_first,
    col,
    concat,
    concat_ws,
    expr,
    initcap,
    isnull,
    lit,
    lower,
    mode,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from mailtremor.llm.formats import (
    PII_FORMATS,
    PII_PREFILTER_PATTERN,
    SurrogateRng,
    PiiFormat,
    case_when,
    interleave,
)
from mailtremor.llm.names import (
    ABBREVIATED_TITLES,
    GENDERED_TITLES,
    CONSONANTS_AND_VOWELS,
    NAME_STYLES,
    TITLES,
    NameStyle,
)
from mailtremor.operators.joins import broadcast_if_small, skew_join_summary
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

# After this many taken surrogates of a value's own length, each further attempt is a character longer.
_SAME_LENGTH_ATTEMPTS = 4

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_NAME_TAIL = r"[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]++)?"
_CAPITALISED = rf"(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{_NAME_TAIL}"
_NAME_CANDIDATE = rf"(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}{_NAME_TAIL}"
_SHORT_TITLE = rf"(?=\p{{Lu}}\p{{Ll}})(?i:{'|'.join(ABBREVIATED_TITLES)})\."
# The repeats are possessive, so a run of any length is matched without recursion.
_NAME_RUN = rf"(?: (?:\p{{Lu}}\. ?)*+(?:{_SHORT_TITLE}|{_CAPITALISED}))++"


def pseudonymize_pii(
    documents: DataFrame, secret: str, styles: Sequence[NameStyle] = NAME_STYLES
) -> DataFrame:
    """All rows and columns, with surrogates in `text`, their number as `n_replaced`, and their `kinds`.

    Replaced are the `FORMATS` and people's names. A person is a title or a given name of `styles`,
    followed by a whole run of capitalised words, perhaps with initials between them; those words are then
    replaced throughout that document. A given name that no style lists takes the gender of the titles
    that most often precede it in the corpus.

    Texts without personal data, null ones too, are unchanged. Rows that are repeated, or share or lack
    a `doc_id`, are handled like any other. Input columns named like the two new ones are replaced.
    Text is shuffled only if the replacements are too many to broadcast.
    """
    workspace = Workspace(documents.sparkSession)
    formats = (*PII_FORMATS, _build_name_format(styles))
    key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    mentions = materialize(
        _find_mentions(documents.select(key, "text"), formats, styles)
    )
    entities = mentions.filter("entity IS NOT NULL")
    different = entities.groupBy("entity").agg(
        F.count("*").alias("count"), mode("gender", True).alias("gender")
    )
    surrogates = assign_surrogates(different, secret, formats).drop("gender")
    rendered = _dispatch_by_kind(
        formats, lambda own: own.render(col("value"), col("surrogate"))
    )
    edits = (
        skew_join_summary(entities, surrogates, "entity", spread_by="key")
        .withColumn("value", rendered)
        .select(mentions.columns)
        .union(mentions.filter("entity IS NULL"))
        .groupBy("key", "has_names")
        .agg(
            expr("sort_array(collect_set(struct(place, value, entity.kind))) AS edits")
        )
    )
    edits = broadcast_if_small(edits)
    workspace.keep_only(edits)

    text = col("row.text")
    between = when(col("has_names"), split(text, _build_pattern(formats))).otherwise(
        split(text, _build_pattern(PII_FORMATS))
    )
    spliced = interleave(between, "edits.value")
    kinds = expr("coalesce(array_compact(edits.kind), array())")
    changed = (
        col("row")
        .withField("text", when(isnull("edits"), text).otherwise(spliced))
        .withField("n_replaced", size(kinds))
        .withField("kinds", sort_array(array_distinct(kinds)))
    )
    rows = documents.select(key, struct("*").alias("row"))
    return rows.join(edits, "key", "left").select(changed.alias("row")).select("row.*")


def assign_surrogates(
    entities: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Give each different `entity`, a struct of `kind` and `canonical`, a `surrogate` that is its alone.

    Only those whose claim is refused draw again, and only their rows are stored again.
    """
    workspace = Workspace(entities.sparkSession)
    inner, outer = (
        lit(sha256(f"{use}:{secret}".encode()).hexdigest())
        for use in ("inner", "outer")
    )
    # A value that is real, or already given away, has no `entity` and so comes before every claim on it.
    first = (
        row_number().over(
            Window.partitionBy("surrogate").orderBy(asc_nulls_first("entity"))
        )
        == 1
    )
    waiting, accepted = materialize(entities), []
    taken = waiting.selectExpr("entity.canonical AS surrogate")
    for attempt in count():
        message = concat_ws(":", inner, lit(str(attempt)), "entity.canonical")
        seed = sha2(concat(outer, sha2(message, 256)), 256)
        draw = SurrogateRng(
            col("seed"), outer, max(0, attempt + 1 - _SAME_LENGTH_ATTEMPTS)
        )
        invented = _dispatch_by_kind(
            formats, lambda own: own.invent(draw, col("entity.canonical"))
        )
        claims = materialize(
            waiting.withColumn("seed", seed)
            .withColumn("surrogate", invented)
            .drop("seed")
        )
        judged, measured = materialize_and_measure(
            claims.unionByName(
                taken.join(claims, "surrogate", "left_semi"), allowMissingColumns=True
            )
            .withColumn("granted", first)
            .filter("entity IS NOT NULL"),
            refused=expr("count_if(NOT granted)"),
        )
        granted, waiting = (
            judged.filter(outcome).drop("granted")
            for outcome in ("granted", "NOT granted")
        )
        accepted.append(granted)
        if not measured["refused"]:
            workspace.keep_only(*accepted)
            return reduce(DataFrame.union, accepted)
        taken = taken.union(granted.select("surrogate"))
        workspace.keep_only(taken)


def _find_mentions(
    texts: DataFrame, formats: Sequence[PiiFormat], styles: Sequence[NameStyle]
) -> DataFrame:
    """Each match in each text, in order of `place`. A capitalised word that is nobody's name has no `entity`."""
    text, value = col("text"), col("value")
    has_names = size("names") > 0
    matches = when(
        has_names, regexp_extract_all(text, lit(_build_pattern(formats)), 0)
    ).when(
        text.rlike(PII_PREFILTER_PATTERN),
        regexp_extract_all(text, lit(_build_pattern(PII_FORMATS)), 0),
    )

    def marked(match: Column) -> Column:
        word = lower(match)
        gender = case_when(
            (array_contains(gender, word), lit(gender)) for gender in GENDERED_TITLES
        )
        return struct(
            match.alias("value"),
            array_contains("names", word).alias("named"),
            gender.alias("gender"),
        )

    # What has none of the other forms was matched for its context.
    by_form = [(value.rlike(f"^(?:{own.pattern})$"), lit(own.kind)) for own in formats]
    entity = struct(
        "entity.kind",
        _dispatch_by_kind(formats, lambda own: own.canonical(value)).alias("canonical"),
    )
    return (
        texts.withColumn("people", _extract_people(text, styles))
        .withColumns(_extract_name_words(col("people")))
        .select(
            "key",
            has_names.alias("has_names"),
            posexplode(transform(matches, marked)).alias("place", "match"),
        )
        .select("key", "has_names", "place", "match.*")
        .withColumn(
            "entity", struct(case_when(by_form).otherwise("secret").alias("kind"))
        )
        .withColumn("entity", when(expr("named OR entity.kind <> 'name'"), entity))
        .drop("named")
    )


def _build_pattern(formats: Sequence[PiiFormat]) -> str:
    return f"{_START}(?:{'|'.join(own.pattern for own in formats)}){_END}"


def _dispatch_by_kind(
    formats: Sequence[PiiFormat], value: Callable[[PiiFormat], Column]
) -> Column:
    return case_when((col("entity.kind") == own.kind, value(own)) for own in formats)


def _extract_people(text: Column, styles: Sequence[NameStyle]) -> Column:
    """The people that a text introduces, with their titles, in lower case and one run of words to a line."""
    titles = [*TITLES, *ABBREVIATED_TITLES]
    openers = [
        *titles,
        *(f"{title}." for title in ABBREVIATED_TITLES),
        *(name for own in styles for name in own.given),
    ]
    # Openers are tried only before another capital. A match uses up its run, so no run is read once for each word.
    opener = rf"(?=\p{{Lu}}){_START}(?={_CAPITALISED}\.? \p{{Lu}})(?iu:{'|'.join(map(re.escape, openers))})"
    return lower(array_join(regexp_extract_all(text, lit(opener + _NAME_RUN), 0), "\n"))


def _extract_name_words(people: Column) -> dict[str, Column]:
    """The different words of all the `names`, and for each gender the given names that follow one of its titles."""

    def words(pattern: str) -> Column:
        return array_except(
            regexp_extract_all(people, lit(pattern), 1),
            lit([*TITLES, *ABBREVIATED_TITLES]),
        )

    word = r"([^ .\n]{2,})"
    given = {
        gender: words(rf"{_START}(?:{'|'.join(own)})\.? (?={word} )")
        for gender, own in GENDERED_TITLES.items()
    }
    return {"names": words(word), **given}


def _build_name_format(styles: Sequence[NameStyle]) -> PiiFormat:
    def coin(draw: SurrogateRng, style: NameStyle, ending: str) -> Column:
        places = sequence(lit(0), lit(4 + 2 * (draw.extra // 2)))
        letters = transform(
            places,
            lambda place: draw.letter(
                lit(list(CONSONANTS_AND_VOWELS[style.script]))[place % 2], place
            ),
        )
        return concat(array_join(letters, ""), lit(ending))

    def given_name(draw: SurrogateRng, style: NameStyle) -> Column:
        if draw.extra:
            return coin(draw, style, style.given_ending)
        return split(lit(" ".join(style.given)), " ")[draw.below(len(style.given), 0)]

    def invent(draw: SurrogateRng, name: Column) -> Column:
        unlisted = ~name.isin([listed for own in styles for listed in own.given])
        given, family = [], []
        for own in styles:
            in_script = name.rlike(rf"^\p{{Is{own.script}}}")
            titled = unlisted & in_script & (col("gender") == own.gender)
            given.append((name.isin(*own.given) | titled, given_name(draw, own)))
            family.append(
                (
                    in_script & name.rlike(own.family_pattern),
                    coin(draw, own, own.family_ending),
                )
            )
        return case_when([*given, *family]).otherwise(draw.scramble(name))

    def render(value: Column, surrogate: Column) -> Column:
        return when(value == upper(value), upper(surrogate)).otherwise(
            initcap(surrogate)
        )

    return PiiFormat("name", _NAME_CANDIDATE, lower, invent, render)
