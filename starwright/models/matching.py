"""Entity resolution for differently spelled customer records of the same company.

Records that share a customer code are positive examples and show how names, addresses and contacts
vary; random pairs provide negative examples. A logistic regression is trained on both without the
code as a feature, so it also recognises a company that trades under two codes.

Records that are identical after normalisation are paired with the first one, which represents them
in later steps. All pairs of distinct records that share a blocking key are then scored. Blocking
requires two matching fields, one of which may be a name with a typo, or a near match on the whole
record. A widely shared phone therefore does not form a block on its own, and no record affects
which other records are compared.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rint,
    rtrim,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starwright.functions.text import customer_code, extract_digits, normalize_text
from starwright.operators.components import star_edges
from starwright.operators.constraints import any_null
from starwright.operators.lookup import lookup
from starwright.operators.pairs import generate_tiled_pairs
from starwright.operators.reshape import union_with_label
from starwright.sources.extracts import open_extracts
from starwright.sources.locations import Location
from starwright.sources.scratch import Scratch, checkpointed
from starwright.sources.warehouse import open_warehouse
from starwright.tables import CONTACT_COLUMNS, CUSTOMERS

# Legal-form suffixes, which often vary between records of the same company.
_LEGAL_SUFFIX_PATTERN = "( (CO|COOP|CORP|GMBH|GROUP|INC|LLC|LTD|PLC))+$"

_MATCH_FIELDS = ("name", "contact", "address", "city", "postal_code", "phone")
_BLOCKING_KEYS = (
    ("name", "address"),
    ("name", "contact"),
    ("phone", "contact"),
    ("address", "postal_code"),
    ("address", "contact"),
)
# When one of these fields matches, names may differ by one character.
_FUZZY_BLOCKING_FIELDS = ("phone", "postal_code")
# Each LSH band is a bottom-k MinHash of a record's trigrams, computed with its own seed.
_BANDS, _BAND_TRIGRAMS = 8, 10
_FUZZY_MATCH_FIELDS = ("name", "address", "contact")
_EXACT_MATCH_FIELDS = ("name", "phone", "postal_code", "city")
_RANDOM_GROUP_SIZE = 4


def customer_match_model(
    spark: SparkSession, location: Location, threshold: float = 0.5
) -> DataFrame:
    """Return scored pairs of differently spelled customer records that are likely to match.

    A ``record`` is identified by its database and customer id, or by ``dw`` and its key. Matches
    without ``same_code`` are duplicates that the dimension load cannot detect.
    """
    is_random_pair = col("found_by") == "chance"
    with Scratch(spark) as scratch:
        records = scratch.keep(_load_normalized_customers(spark, location))
        pairs = {
            "block": _generate_candidate_pairs(records, scratch),
            "chance": _sample_random_pairs(records),
        }
        compared = checkpointed(
            _compare_fields(scratch.keep(union_with_label(pairs, "found_by")), records)
        )
        # Aggregate identical comparison vectors into weighted examples to bound the training cost.
        labelled = compared.filter(col("same_code") | is_random_pair)
        train_df = scratch.keep(labelled.groupBy("agreement", "same_code").count())
        scored = _predict_match_probability(
            compared.filter(~is_random_pair & ~col("same_spelling")), train_df
        )
    matches = scored.filter(col("match_probability") >= threshold)
    return matches.drop("found_by", "same_spelling", "agreement")


def _load_normalized_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Load source and warehouse customers and normalise the fields used for matching."""
    source_df = open_extracts(spark, location).distinct(CUSTOMERS)
    source_df = source_df.withColumn(
        "record", concat_ws(":", "source_db", "customer_id")
    )
    warehouse_df = open_warehouse(spark, location).customers
    warehouse_df = warehouse_df.withColumn(
        "record", format_string("dw:%d", "customer_key")
    )
    return source_df.unionByName(warehouse_df, allowMissingColumns=True).select(
        "record",
        "company_name",
        xxhash64(rtrim("customer_id"), *CONTACT_COLUMNS).alias("spelling"),
        customer_code().alias("code"),
        regexp_replace(_words("company_name"), _LEGAL_SUFFIX_PATTERN, "").alias("name"),
        _words("contact_name").alias("contact"),
        _words("address").alias("address"),
        _words("city").alias("city"),
        _words("postal_code").alias("postal_code"),
        extract_digits("phone").alias("phone"),
    )


def _words(column: str) -> Column:
    return normalize_text(regexp_replace(column, r"[^\p{L}\p{N}]+", " "))


def _generate_candidate_pairs(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Return candidate pairs as (``node``, ``parent``), where ``parent`` is the lower record id."""
    non_empty = records.filter(coalesce(*_MATCH_FIELDS).isNotNull())
    contents = non_empty.select(
        "record", to_json(struct(*_MATCH_FIELDS)).alias("contents")
    )
    exact_duplicates = scratch.keep(star_edges(contents, "contents", "record"))
    records = records.join(
        exact_duplicates.withColumnRenamed("node", "record"), "record", "left"
    )
    field_blocks = records.filter(
        isnull("parent") & coalesce(*_MATCH_FIELDS).isNotNull()
    )
    field_blocks = field_blocks.withColumn("trigrams", _trigrams()).select(
        explode(_build_blocking_keys()), "record"
    )
    code_blocks = records.select(xxhash64("code"), coalesce("parent", "record"))
    members = scratch.keep(
        field_blocks.union(code_blocks).toDF("basket", "item").dropna().distinct()
    )
    pairs = generate_tiled_pairs(members).select("item_2", "item_1").distinct()
    return exact_duplicates.union(pairs)


def _build_blocking_keys() -> Column:
    def build_exact_key(fields: tuple[str, ...]) -> Column:
        return when(~any_null(fields), xxhash64(lit(" ".join(fields)), *fields))

    def build_fuzzy_keys(field: str) -> Column:
        def hash_deletion(position: Column) -> Column:
            return xxhash64(lit(field), field, overlay("name", lit(""), position, 1))

        positions = sequence(lit(1), length("name") + 1)
        return when(
            ~any_null(["name", field]), transform(positions, hash_deletion)
        ).otherwise(array())

    def build_band_key(seed: int) -> Column:
        hashes = transform("trigrams", lambda trigram: xxhash64(trigram, lit(seed)))
        return xxhash64(F.slice(sort_array(hashes), 1, _BAND_TRIGRAMS))

    keys = array(
        *map(build_exact_key, _BLOCKING_KEYS), *map(build_band_key, range(_BANDS))
    )
    return concat(keys, *map(build_fuzzy_keys, _FUZZY_BLOCKING_FIELDS))


def _trigrams() -> Column:
    text = concat_ws(" ", lit(""), *_FUZZY_MATCH_FIELDS, lit(""))
    exact_values = array_compact(array("phone", "postal_code", "city"))
    return array_union(regexp_extract_all(text, lit("(?=(...))"), 1), exact_values)


def _sample_random_pairs(records: DataFrame) -> DataFrame:
    n_groups = max(records.count() // _RANDOM_GROUP_SIZE, 1)
    members = records.select(
        "record", pmod(xxhash64("record"), n_groups).alias("group")
    )
    return star_edges(members, "group", "record")


def _compare_fields(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Score field similarity per pair from -1 to 1 (identical) in steps of 0.2, or 0 if missing."""
    joined = pairs
    for join_key, side in (("parent", "one"), ("node", "other")):
        fields = records.select(col("record").alias(join_key), struct("*").alias(side))
        joined = lookup(joined, fields, join_key, "inner", profile=pairs)

    left, right = col("one"), col("other")
    similarities = [
        (left[field] == right[field]).cast("double") for field in _EXACT_MATCH_FIELDS
    ]
    for field in _FUZZY_MATCH_FIELDS:
        max_length = greatest(length(left[field]), length(right[field]))
        similarities.append(1 - levenshtein(left[field], right[field]) / max_length)
    scores = (
        coalesce(rint(10 * similarity) / 5 - 1, lit(0.0)) for similarity in similarities
    )
    return joined.select(
        left["record"].alias("record"),
        right["record"].alias("other_record"),
        left["code"].alias("customer_code"),
        right["code"].alias("other_customer_code"),
        left["company_name"].alias("company_name"),
        right["company_name"].alias("other_company_name"),
        (left["code"] == right["code"]).alias("same_code"),
        (left["spelling"] == right["spelling"]).alias("same_spelling"),
        array(*scores).alias("agreement"),
        "found_by",
    )


def _predict_match_probability(pairs: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``match_probability``, using ``same_code`` if the training data lacks a class."""
    label = col("same_code").cast("double")
    if train_df.select(label).distinct().count() < 2:
        return pairs.withColumn("match_probability", label)
    features = array_to_vector(col("agreement"))
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(train_df.withColumns({"features": features, "label": label}))
    probability = vector_to_array(col("probability"))[1].alias("match_probability")
    scored = model.transform(pairs.withColumn("features", features))
    return scored.select(*pairs.columns, probability)
