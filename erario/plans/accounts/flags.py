"""Set accounts' legal flags with keyword rules, or predict them with a classifier trained on reviewed accounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.text import mentions
from erario.operators.groups import with_membership_flag
from erario.plans.load.changes import upsert_dimension
from erario.sources.exports import read_table, working_copy
from erario.sources.store import Store, Transaction
from erario.tables import ACCOUNTS, LEGAL_FLAGS

FlagRules = Mapping[str, Sequence[str]]

# A flag is set when the account name contains any of its keywords.
KEYWORD_RULES: FlagRules = {
    "is_base_receita_25": ("imposto", "cota-parte"),
    "is_despesa_mde": ("educação", "ensino", "creche", "escola", "magistério", "mde"),
    "is_fundeb_70": ("magistério", "professor"),
    "is_despesa_saude": budget.HEALTH_KEYWORDS,
    "is_bloco_assistencia": budget.ASSISTANCE_KEYWORDS,
    "is_gasto_pessoal": budget.PAYROLL_KEYWORDS,
}

_NUM_HASH_FEATURES = 1 << 15


def apply_flag_rules(store: Store, rules: FlagRules) -> DataFrame:
    """Overwrite the flags named in ``rules``. Return the accounts with their count of changed flags, ``n_changed``."""
    if not rules or not set(rules) <= set(LEGAL_FLAGS):
        raise ValueError(f"rules must be for some of {LEGAL_FLAGS}, not {tuple(rules)}")
    with store.transaction() as transaction:
        before = transaction.read(ACCOUNTS)
        flags = (
            mentions(F.col("nome_conta"), *keywords).alias(flag)
            for flag, keywords in rules.items()
        )
        upsert_dimension(transaction, ACCOUNTS, before.select("cod_conta", *flags))
    n_changed = sum(
        (~F.col(flag).eqNullSafe(F.col("before")[flag])).cast("int") for flag in rules
    )
    joined = store.read(ACCOUNTS).join(
        before.select("cod_conta", F.struct(*rules).alias("before")), "cod_conta"
    )
    return joined.select(*ACCOUNTS.columns, n_changed.alias("n_changed"))


def flag_unreviewed_accounts(
    transaction: Transaction,
    known_accounts: DataFrame,
    rules: FlagRules = KEYWORD_RULES,
) -> None:
    """Apply ``rules`` only to null flags and to accounts that are not in ``known_accounts``."""
    accounts = with_membership_flag(
        transaction.read(ACCOUNTS), "known", known_accounts.select("cod_conta")
    )
    flags = {
        flag: F.coalesce(
            F.when(F.col("known"), F.col(flag)),
            mentions(F.col("nome_conta"), *keywords),
        )
        for flag, keywords in rules.items()
    }
    upsert_dimension(
        transaction, ACCOUNTS, accounts.withColumns(flags).select("cod_conta", *flags)
    )


def _with_name_features(accounts: DataFrame) -> DataFrame:
    """Hash each name's unigrams and bigrams into features. Bigrams distinguish "escola de samba" from a school."""
    tokens = F.regexp_extract_all(F.lower("nome_conta"), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        accounts.withColumn("words", tokens)
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )


def predict_flag(accounts: DataFrame, flag: str = "is_despesa_mde") -> DataFrame:
    """Predict the ``probability`` that ``flag`` applies to each account, using logistic regression on its name.

    The model is trained on reviewed accounts, except those whose code length is a multiple of five.
    These are held out with ``role`` set to ``test``, so that accuracy can be measured from the output.
    """
    role = (
        F.when(F.col(flag).isNull(), "unlabelled")
        .when(F.length("cod_conta") % 5 == 0, "test")
        .otherwise("train")
    )
    dataset = _with_name_features(
        accounts.withColumns({"role": role, "label": F.col(flag).cast("double")})
    )
    training = dataset.filter(F.col("role") == "train").select("label", "features")
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = dataset.withColumn("probability", F.lit(max_label or 0.0))
    else:
        # Without standardisation, regularisation penalises rare terms most, such as the name of one school.
        classifier = LogisticRegression(
            maxIter=25, regParam=0.002, standardization=False, probabilityCol="beliefs"
        )
        scored = (
            classifier.fit(training)
            .transform(dataset)
            .withColumn("probability", vector_to_array("beliefs")[1])
        )
    return scored.select(
        "cod_conta",
        "role",
        "probability",
        (F.col("probability") >= 0.5).alias("predicted"),
    )


def classify_accounts(
    spark: SparkSession, data_dir: str, rules: FlagRules = KEYWORD_RULES
) -> DataFrame:
    """Set the legal flags in a copy of the account dimension from keyword rules."""
    return apply_flag_rules(working_copy(spark, data_dir), rules)


def learn_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on account names to predict the education spending flag for unreviewed accounts."""
    return predict_flag(read_table(spark, data_dir, ACCOUNTS))
