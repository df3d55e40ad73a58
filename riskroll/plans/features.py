"""The applicant feature table: one wide row per applicant from five history tables.

Each history table is aggregated once (one shuffle on the applicant id) with
every statistic it contributes folded into that single aggregation; the five
roll-ups are then left-joined to the stacked applications in a fixed order.
Right-hand names are suffixed only when they collide with a name already in
the accumulated table, so output names depend on that order:

====  ========================  ======================================  =======
step  table                     roll-up                                  suffix
====  ========================  ======================================  =======
1     previous_application      row count and total credit               --
2     previous_application      mean of every numeric column             _PAVG
3     previous_application      code of the modal value per text column  _BAVG
4     credit_card_balance       recency-weighted means                   _CCAVG
5     credit_card_balance       text columns of the latest snapshot      _CCAVG
6     bureau                    mean of every numeric column             _BAVG
7     pos_cash_balance          recency-weighted means of four columns   _CAVG
8     pos_cash_balance          text columns of the latest snapshot      _CAVG
9     installments_payments     mean of every numeric column             _IAVG
====  ========================  ======================================  =======
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskroll.functions.columns import numeric_columns, string_columns
from riskroll.operators.encode import Vocabulary
from riskroll.operators.frames import stack_train_test
from riskroll.operators.joins import enrich_in_steps, left_enrich
from riskroll.operators.rollups import (
    count_sum_part, latest_part, mean_part, mode_part, rollup, weighted_mean_part,
)
from riskroll.sources.tables import ENTITY_KEY, LABEL, read_table

POS_WEIGHTED_COLUMNS = ["cnt_instalment", "cnt_instalment_future", "sk_dpd", "sk_dpd_def"]
MONTH = "months_balance"


@dataclass
class HistoryTables:
    previous: DataFrame
    card: DataFrame
    bureau: DataFrame
    pos: DataFrame
    installments: DataFrame


def load_histories(spark: SparkSession, data_dir: str) -> HistoryTables:
    return HistoryTables(
        previous=read_table(spark, data_dir, "previous_application"),
        card=read_table(spark, data_dir, "credit_card_balance"),
        bureau=read_table(spark, data_dir, "bureau"),
        pos=read_table(spark, data_dir, "pos_cash_balance"),
        installments=read_table(spark, data_dir, "installments_payments"),
    )


def previous_mode_codes(previous: DataFrame, key: str = ENTITY_KEY, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Per applicant, the code (as text) of the modal value of each text column.

    Codes rank the values of the whole table in code-point order, so the mode
    of the codes (ties to the lowest code) is the code of the mode of the
    values (ties to the smallest value): the modes are found on the values and
    only the per-applicant results are translated.
    """
    strings = string_columns(previous, exclude=[key])
    vocab = vocabulary or Vocabulary.fit(previous, strings)
    modes = rollup(previous, key, [mode_part(strings)])
    return vocab.encode(modes, strings, as_string=True)


def build_features(entities: DataFrame, h: HistoryTables, key: str = ENTITY_KEY) -> DataFrame:
    """Enrich ``entities`` with the nine roll-ups (see the module table)."""
    prev = h.previous
    prev_numeric = numeric_columns(prev, exclude=[key])
    prev_strings = string_columns(prev, exclude=[key])
    prev_vocab = Vocabulary.fit(prev, prev_strings)
    prev_roll = rollup(prev, key, [
        count_sum_part(prev, "amt_credit", "prev_app_count", "total_prev_loan_amt"),
        mean_part(prev, prev_numeric),
        mode_part(prev_strings),
    ])
    prev_roll = prev_vocab.encode(prev_roll, prev_strings, as_string=True)

    card = h.card
    card_numeric = numeric_columns(card, exclude=[key])
    card_strings = string_columns(card, exclude=[key])
    card_roll = rollup(card, key, [
        weighted_mean_part(card, MONTH, card_numeric),
        latest_part(card, key, MONTH, card_strings, tiebreak=["sk_id_prev"], names=[f"__l_{c}" for c in card_strings]),
    ])

    bureau_roll = rollup(h.bureau, key, [mean_part(h.bureau, numeric_columns(h.bureau, exclude=[key]))])

    pos = h.pos
    pos_strings = string_columns(pos, exclude=[key])
    pos_roll = rollup(pos, key, [
        weighted_mean_part(pos, MONTH, POS_WEIGHTED_COLUMNS),
        latest_part(pos, key, MONTH, pos_strings, tiebreak=["sk_id_prev"], names=[f"__l_{c}" for c in pos_strings]),
    ])

    inst = h.installments
    inst_roll = rollup(inst, key, [mean_part(inst, numeric_columns(inst, exclude=[key]))])

    out = entities
    out = enrich_in_steps(out, prev_roll, key, [
        (["prev_app_count", "total_prev_loan_amt"], ""), (prev_numeric, "_PAVG"), (prev_strings, "_BAVG")])
    card_roll = card_roll.select(key, *card_numeric, *[card_roll[f"__l_{c}"].alias(c) for c in card_strings])
    out = enrich_in_steps(out, card_roll, key, [(card_numeric, "_CCAVG"), (card_strings, "_CCAVG")])
    out = left_enrich(out, bureau_roll, key, "_BAVG")
    pos_roll = pos_roll.select(key, *POS_WEIGHTED_COLUMNS, *[pos_roll[f"__l_{c}"].alias(c) for c in pos_strings])
    out = enrich_in_steps(out, pos_roll, key, [(POS_WEIGHTED_COLUMNS, "_CAVG"), (pos_strings, "_CAVG")])
    out = left_enrich(out, inst_roll, key, "_IAVG")
    return out


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over all applicants (training and test stacked, ``is_train`` kept)."""
    entities = stack_train_test(read_table(spark, data_dir, "application_train"),
                                read_table(spark, data_dir, "application_test"), LABEL)
    return build_features(entities, load_histories(spark, data_dir))
