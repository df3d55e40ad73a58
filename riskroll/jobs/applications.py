"""Jobs over the application tables: stacking, roles, profiles, encoding,
imputation, scaling and enrichment with one history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import col, numeric_columns, select_by_type, string_columns
from riskroll.operators import frames, profile
from riskroll.operators.encode import Vocabulary, long_values
from riskroll.operators.joins import left_enrich
from riskroll.operators.rollups import group_mean, latest_part, rollup
from riskroll.operators.scale import Standardizer, approx_medians, exact_medians, fill_value
from riskroll.sources.tables import CREDIT_INPUTS, ENTITY_KEY, LABEL, SCHEMAS, read_table

TRAIN, TEST = "application_train", "application_test"


def _names(schema: T.StructType, kind: str, exclude=()) -> list[str]:
    want = T.StringType if kind == "string" else T.NumericType
    return [f.name for f in schema.fields if isinstance(f.dataType, want) and f.name not in exclude]


APP_STRINGS = _names(SCHEMAS[TRAIN], "string")
APP_NUMERICS = _names(SCHEMAS[TRAIN], "numeric", exclude=(ENTITY_KEY, LABEL))
APP_COLUMNS = [f.name for f in SCHEMAS[TEST].fields if f.name != ENTITY_KEY]


def stacked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test applications stacked by name, with ``is_train``."""
    return frames.stack_train_test(read_table(spark, data_dir, TRAIN), read_table(spark, data_dir, TEST), LABEL)


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applications, training rows first in the plan, target as double, ``is_train`` kept."""
    return stacked_applications(spark, data_dir)


_APP_SELECT = ", ".join(APP_COLUMNS)
STACK_TRAIN_TEST_SQL = f"""
SELECT sk_id_curr, target::DOUBLE AS target, {_APP_SELECT}, true AS is_train FROM application_train
UNION ALL
SELECT sk_id_curr, NULL::DOUBLE AS target, {_APP_SELECT}, false AS is_train FROM application_test
"""


def split_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled part of the stacked applications (the test part is the second output
    of :func:`riskroll.operators.frames.split_labelled`)."""
    train, _test = frames.split_labelled(stacked_applications(spark, data_dir))
    return train


SPLIT_LABELLED_SQL = f"SELECT sk_id_curr, target::DOUBLE AS target, {_APP_SELECT} FROM application_train"


def separate_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the training applications, keyed by id, without the label."""
    features, _labels = frames.separate_roles(read_table(spark, data_dir, TRAIN), ENTITY_KEY, LABEL)
    return features


SEPARATE_ROLES_SQL = f"SELECT sk_id_curr, {_APP_SELECT} FROM application_train"


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants with payment difficulties (target = 1)."""
    return frames.class_filter(read_table(spark, data_dir, TRAIN), LABEL, 1)


CLASS_FILTER_SQL = "SELECT * FROM application_train WHERE target = 1"


def select_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and every text column of previous applications (chosen by type)."""
    prev = read_table(spark, data_dir, "previous_application")
    return select_by_type(prev, "string", keep=["sk_id_prev", ENTITY_KEY])


SELECT_STRING_COLUMNS_SQL = "SELECT sk_id_prev, sk_id_curr, " + ", ".join(
    _names(SCHEMAS["previous_application"], "string")) + " FROM previous_application"


def head_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The 1,000 previous applications with the smallest ids: a repeatable quick-run slice."""
    prev = read_table(spark, data_dir, "previous_application")
    return frames.head_sample(prev, n, ["sk_id_prev"])


HEAD_SAMPLE_SQL = "SELECT * FROM previous_application ORDER BY sk_id_prev NULLS FIRST LIMIT 1000"


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw input and of the stacked applications."""
    tables = {name: read_table(spark, data_dir, name) for name in CREDIT_INPUTS}
    stacked = tables[TRAIN].unionByName(tables[TEST], allowMissingColumns=True)
    tables["applications_stacked"] = stacked
    return profile.table_shapes(tables)


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(SCHEMAS[t].fields)}::INT AS column_count FROM {t}"
     for t in CREDIT_INPUTS]
    + [f"SELECT 'applications_stacked', (SELECT count(*) FROM application_train) + "
       f"(SELECT count(*) FROM application_test), {len(SCHEMAS[TRAIN].fields)}::INT"]
)


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, share with payment difficulties, and number of label classes."""
    return profile.target_rate(read_table(spark, data_dir, TRAIN), LABEL)


TARGET_RATE_SQL = ("SELECT count(*) AS row_count, avg(target::DOUBLE) AS positive_rate, "
                   "count(DISTINCT target) AS classes FROM application_train")

VALIDATION_KEYS = {
    "application_train": "sk_id_curr", "application_test": "sk_id_curr",
    "previous_application": "sk_id_prev", "bureau": "sk_id_bureau", "bureau_balance": "sk_id_bureau",
    "pos_cash_balance": "sk_id_curr", "credit_card_balance": "sk_id_curr", "installments_payments": "sk_id_curr",
}


def validate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input: sizes, null and repeated keys, repeated rows and orphan history rows."""
    tables = {name: read_table(spark, data_dir, name) for name in CREDIT_INPUTS}
    applicants = tables[TRAIN].select(ENTITY_KEY).unionByName(tables[TEST].select(ENTITY_KEY))
    parts = []
    for name in CREDIT_INPUTS:
        df = tables[name]
        if name in (TRAIN, TEST):
            orphans = None
        elif name == "bureau_balance":
            orphans = profile.orphan_rows(df, "sk_id_bureau", tables["bureau"], "sk_id_bureau")
        else:
            orphans = profile.orphan_rows(df, ENTITY_KEY, applicants, ENTITY_KEY)
        parts.append(profile.input_check(df, name, VALIDATION_KEYS[name], orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input report; the run fails when an application table repeats an id."""
    report = validate_report(spark, data_dir).cache()
    profile.check_unique_keys(report, [TRAIN, TEST])
    return report


def _validate_sql() -> str:
    parts = []
    for t in CREDIT_INPUTS:
        key = VALIDATION_KEYS[t]
        if t in (TRAIN, TEST):
            orphan = "NULL::BIGINT"
        elif t == "bureau_balance":
            orphan = ("(SELECT count(*) FROM bureau_balance WHERE sk_id_bureau NOT IN "
                      "(SELECT sk_id_bureau FROM bureau WHERE sk_id_bureau IS NOT NULL))")
        else:
            orphan = (f"(SELECT count(*) FROM {t} WHERE sk_id_curr IS NOT NULL AND sk_id_curr NOT IN "
                      f"(SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test))")
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(SCHEMAS[t].fields)}::INT AS column_count, "
            f"'{key}' AS key_column, count(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
            f"count(*) - count(DISTINCT {key}) - count(*) FILTER (WHERE {key} IS NULL) AS repeated_keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
            f"{orphan} AS orphan_rows FROM {t}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_INPUTS_SQL = _validate_sql()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of each training-application column that has nulls."""
    return profile.null_profile(read_table(spark, data_dir, TRAIN))


def _null_profile_sql() -> str:
    parts = []
    for f in SCHEMAS[TRAIN].fields:
        miss = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"count(*) FILTER (WHERE {miss}) / count(*) AS null_ratio FROM application_train")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE null_count > 0"


NULL_PROFILE_SQL = _null_profile_sql()


def _stacked_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, TRAIN).select(ENTITY_KEY, *APP_STRINGS)
    test = read_table(spark, data_dir, TEST).select(ENTITY_KEY, *APP_STRINGS)
    return train.unionByName(test)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct count of each application text column, graded ok / warn / drop."""
    return profile.cardinality_profile(_stacked_strings(spark, data_dir), APP_STRINGS)


def _distinct_sql(columns) -> str:
    stacked = "(SELECT * EXCLUDE (target) FROM application_train UNION ALL BY NAME SELECT * FROM application_test)"
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM {stacked})) AS distinct_count"
        for c in columns)


CARDINALITY_PROFILE_SQL = (
    "SELECT column_name, distinct_count, CASE WHEN distinct_count <= 10 THEN 'ok' "
    "WHEN distinct_count <= 100 THEN 'warn' ELSE 'drop' END AS level FROM (" + _distinct_sql(APP_STRINGS) + ")")


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct counts of the application text columns, graded."""
    return profile.approx_cardinality_profile(_stacked_strings(spark, data_dir), APP_STRINGS)


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application text columns kept for one-hot encoding (at most 100 values each)."""
    return kept_low_cardinality(_stacked_strings(spark, data_dir), APP_STRINGS)[0]


def low_cardinality_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applications, numbers included, without the text columns of more than 100 values."""
    return kept_low_cardinality(stacked_applications(spark, data_dir), APP_STRINGS)[1]


def kept_low_cardinality(df: DataFrame, columns, limit: int = 100):
    """``((column_name, distinct_count) of kept columns, df without the dropped columns)``."""
    counts = profile.distinct_counts(df, columns).cache()
    kept = counts.filter(F.col("distinct_count") <= limit)
    dropped = [r["column_name"] for r in counts.filter(F.col("distinct_count") > limit).select("column_name").collect()]
    return kept, df.drop(*dropped)


DROP_HIGH_CARDINALITY_SQL = "SELECT * FROM (" + _distinct_sql(APP_STRINGS) + ") WHERE distinct_count <= 100"


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of every application text column: ``(column_name, value, code)``."""
    return Vocabulary.fit(_stacked_strings(spark, data_dir), APP_STRINGS).table


def _vocab_sql(columns) -> str:
    stacked = "(SELECT * EXCLUDE (target) FROM application_train UNION ALL BY NAME SELECT * FROM application_test)"
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, v AS value, (row_number() OVER (ORDER BY v) - 1)::INT AS code "
        f"FROM (SELECT DISTINCT coalesce({c}, 'NULL') AS v FROM {stacked})" for c in columns)


LABEL_ENCODE_SQL = _vocab_sql(APP_STRINGS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant and text column, the name ``column_code`` of the one indicator set to 1."""
    apps = _stacked_strings(spark, data_dir)
    vocab = Vocabulary.fit(apps, APP_STRINGS)
    coded = vocab.encode(apps, APP_STRINGS)
    long = long_values(coded, APP_STRINGS, keep=[ENTITY_KEY], missing=None)
    return long.select(ENTITY_KEY, "column_name", F.concat_ws("_", "column_name", "value").alias("feature"))


ONE_HOT_ENCODE_SQL = (
    "WITH vocab AS (" + LABEL_ENCODE_SQL + "), apps AS (SELECT * EXCLUDE (target) FROM application_train "
    "UNION ALL BY NAME SELECT * FROM application_test)\n"
    + "\nUNION ALL\n".join(
        f"SELECT a.sk_id_curr, '{c}' AS column_name, '{c}_' || v.code AS feature FROM apps a "
        f"JOIN vocab v ON v.column_name = '{c}' AND v.value = coalesce(a.{c}, 'NULL')" for c in APP_STRINGS))


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binary label as two class indicators."""
    train = read_table(spark, data_dir, TRAIN)
    y = col(LABEL)
    return train.select(ENTITY_KEY, F.when(y == 0, 1).otherwise(0).alias("label_0"),
                        F.when(y == 1, 1).otherwise(0).alias("label_1"))


ONE_HOT_LABEL_SQL = ("SELECT sk_id_curr, CASE WHEN target = 0 THEN 1 ELSE 0 END AS label_0, "
                     "CASE WHEN target = 1 THEN 1 ELSE 0 END AS label_1 FROM application_train")


def _train_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN).select(ENTITY_KEY, *APP_NUMERICS)


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications' numbers with NULL and NaN filled by 0, types kept."""
    return fill_value(_train_numeric(spark, data_dir), APP_NUMERICS, 0)


def _nan_free(c: str, dtype) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if isinstance(dtype, T.DoubleType) else c


_TYPES = {f.name: f.dataType for f in SCHEMAS[TRAIN].fields}
IMPUTE_ZERO_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"coalesce({_nan_free(c, _TYPES[c])}, 0)::{'DOUBLE' if isinstance(_TYPES[c], T.DoubleType) else 'INTEGER'} AS {c}"
    for c in APP_NUMERICS) + " FROM application_train"


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications' numbers as double, NULL and NaN filled by the exact column median."""
    df = _train_numeric(spark, data_dir)
    medians = exact_medians(df, APP_NUMERICS)
    return fill_value(df, APP_NUMERICS, medians, as_double=True)


IMPUTE_MEDIAN_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"coalesce({_nan_free(c, _TYPES[c])}::DOUBLE, (SELECT median({_nan_free(c, _TYPES[c])}::DOUBLE) "
    f"FROM application_train)) AS {c}" for c in APP_NUMERICS) + " FROM application_train"


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated medians of the training applications' numeric columns.

    :func:`approx_median_fill` applies them to return the filled table.
    """
    medians = approx_medians(_train_numeric(spark, data_dir), APP_NUMERICS)
    rows = [(c, None if medians[c] is None else float(medians[c])) for c in APP_NUMERICS]
    return spark.createDataFrame(rows, "column_name string, median_estimate double")


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training applications' numbers with missing values filled by sketch medians."""
    df = _train_numeric(spark, data_dir)
    return fill_value(df, APP_NUMERICS, approx_medians(df, APP_NUMERICS), as_double=True)


def standardize_fit(spark: SparkSession, data_dir: str):
    """(zero-filled training numbers, fitted standardizer) for the training applications."""
    filled = fill_value(_train_numeric(spark, data_dir), APP_NUMERICS, 0, as_double=True)
    return filled, Standardizer.fit(filled, APP_NUMERICS)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications' numbers zero-filled, then scaled to mean 0 and unit population variance."""
    filled, scaler = standardize_fit(spark, data_dir)
    return scaler.transform(filled)


def _standardize_sql() -> str:
    filled = ", ".join(f"coalesce({_nan_free(c, _TYPES[c])}::DOUBLE, 0) AS {c}" for c in APP_NUMERICS)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in APP_NUMERICS)
    outs = ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in APP_NUMERICS)
    return (f"WITH f AS (SELECT sk_id_curr, {filled} FROM application_train), s AS (SELECT {stats} FROM f) "
            f"SELECT sk_id_curr, {outs} FROM f, s")


STANDARDIZE_SQL = _standardize_sql()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized training numbers packed in table order into one array per applicant,
    with the label as double.  :data:`APP_NUMERICS` is the ordered feature-name list."""
    filled, scaler = standardize_fit(spark, data_dir)
    scaled = scaler.transform(filled)
    labels = read_table(spark, data_dir, TRAIN).select(ENTITY_KEY, col(LABEL).cast("double").alias("label"))
    packed = scaled.select(ENTITY_KEY, F.array(*[col(c) for c in APP_NUMERICS]).alias("features"))
    return packed.join(labels, ENTITY_KEY).select(ENTITY_KEY, "features", "label")


def left_enrich_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications with per-applicant previous-application means; colliding
    names get ``_PAVG``."""
    train = read_table(spark, data_dir, TRAIN)
    means = group_mean(read_table(spark, data_dir, "previous_application"), ENTITY_KEY)
    return left_enrich(train, means, ENTITY_KEY, "_PAVG")


def _left_enrich_sql() -> str:
    from riskroll.jobs.rollups import PREV_APP_MEANS_SQL
    train_cols = [f.name for f in SCHEMAS[TRAIN].fields]
    lower = {c.lower() for c in train_cols}
    from riskroll.jobs.rollups import PREV_APP_MEAN_COLUMNS
    right = ", ".join(f"m.{c}" + (f" AS {c}_PAVG" if c.lower() in lower else "") for c in PREV_APP_MEAN_COLUMNS)
    left = ", ".join(f"a.{c}" for c in train_cols)
    return f"SELECT {left}, {right} FROM application_train a LEFT JOIN ({PREV_APP_MEANS_SQL}) m USING (sk_id_curr)"


LEFT_ENRICH_SQL = _left_enrich_sql()


def join_latest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications plus the status of each applicant's latest card snapshot."""
    train = read_table(spark, data_dir, TRAIN)
    card = read_table(spark, data_dir, "credit_card_balance")
    latest = rollup(card, ENTITY_KEY, [latest_part(card, ENTITY_KEY, "months_balance", ["name_contract_status"],
                                                   tiebreak=["sk_id_prev"])])
    return left_enrich(train, latest, ENTITY_KEY)


def _join_latest_card_sql() -> str:
    from riskroll.jobs.rollups import CARD_LATEST_ROW_SQL
    return (f"SELECT a.*, l.name_contract_status FROM application_train a "
            f"LEFT JOIN ({CARD_LATEST_ROW_SQL}) l USING (sk_id_curr)")


JOIN_LATEST_CARD_SQL = _join_latest_card_sql()
