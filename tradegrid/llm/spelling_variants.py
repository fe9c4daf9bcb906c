"""Group rare spelling variants in a corpus under more frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tradegrid.llm.columns import valid_text
from tradegrid.llm.components import resolve_roots
from tradegrid.llm.near_words import (
    LATIN_LETTERS,
    LetterTreeConfig,
    find_one_edit_pairs,
)
from tradegrid.session import release_materialized, materialize, staged_briefly

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5


def _build_character_class(letters: str) -> str:
    return (
        "["
        + "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}"
            for first, last in _code_point_ranges(letters)
        )
        + "]"
    )


def _code_point_ranges(letters: str) -> list[tuple[int, int]]:
    code_points = set(map(ord, letters))
    starts, ends = (
        [code for code in sorted(code_points) if code + step not in code_points]
        for step in (-1, 1)
    )
    return list(zip(starts, ends))


def _ascii_lower(word: Column) -> Column:
    # Fast path: on pure ASCII, lower() is equivalent to translate() and several times faster.
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, alphabet: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no rows, and long texts are not truncated. Other columns are ignored.
    """
    uppercase = "".join(
        letter.upper() for letter in alphabet if letter in ascii_lowercase
    )
    matches = regexp_extract_all(
        valid_text(),
        lit(
            f"{_build_character_class(alphabet + uppercase)}{{{max(min_length, 1)},}}+"
        ),
        0,
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", _ascii_lower(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
    tree_config: LetterTreeConfig = LetterTreeConfig(),
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` letters and ``min_count`` occurrences to its canonical spelling.

    Returns one row per word. ``n`` is its frequency and ``n_near`` is its number of neighbours at edit distance 1.
    ``form`` is the most frequent neighbour (ties broken by code point order) and ``form_n`` is that neighbour's
    frequency; both are null unless ``form_n >= n * dominance_ratio``. ``root`` is the word reached by following
    ``form`` transitively, or the word itself if it has no ``form``.

    Duplicate rows count as separate occurrences. Null and empty words, and words with characters outside the
    alphabet, are excluded. Long words are not truncated, so memory use is proportional to word length. Other
    columns are ignored, and empty input produces an empty result.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or chains of forms would not end"
        )
    # A predicate on the word alone would be pushed below the aggregation and evaluated for every occurrence.
    frequent_word = when(col("n") >= min_count, col("word"))
    is_valid = frequent_word.rlike(
        rf"\A{_build_character_class(tree_config.alphabet)}{{{max(min_length, 1)},}}+\z"
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(count("*").alias("n")).where(is_valid)
    )

    with staged_briefly(find_one_edit_pairs(word_counts, tree_config)) as pairs:
        neighbours = pairs.union(pairs.select("other", "word")).join(
            word_counts.withColumnRenamed("word", "other"), "other"
        )
        neighbour_stats = neighbours.groupBy("word").agg(
            count("*").alias("n_near"),
            F.max("n").alias("form_n"),
            min_by("other", struct(-col("n"), "other")).alias("form"),
        )
        is_variant = col("form_n") >= col("n") * dominance_ratio
        form_columns = {
            name: when(is_variant, col(name)) for name in ("form", "form_n")
        }
        forms_df = materialize(
            word_counts.join(neighbour_stats, "word", "left")
            .withColumns(form_columns)
            .fillna({"n_near": 0})
        )
    release_materialized(word_counts)

    roots = resolve_roots(forms_df.select("word", "form").dropna().toDF("node", "root"))
    joined_df = forms_df.join(roots.withColumnRenamed("node", "word"), "word", "left")
    return joined_df.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
