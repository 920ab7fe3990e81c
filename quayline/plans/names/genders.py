"""Gender profiles for stored names and gender prediction for unseen names."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from quayline.operators.classify import with_probability
from quayline.plans.names.files import parse_name_rows

# Fixes the model size regardless of the number of names.
_NUM_HASH_FEATURES = 1 << 14


def build_gender_profile(stored_names: DataFrame) -> DataFrame:
    """Return each name's most common gender across feeds, with counts showing how much they disagree."""
    labeled_names = stored_names.filter("name <> '' AND gender <> ''")
    # The subtotal row (null gender) counts the name's feeds across all genders.
    votes = labeled_names.groupingSets(
        [["name", "gender"], ["name"]], "name", "gender"
    ).agg(count_distinct("feed_id").alias("feeds"))
    profiles = votes.groupBy("name").agg(
        expr(
            "min(struct(-feeds, gender, feeds)) FILTER (WHERE gender IS NOT NULL) AS winner"
        ),
        F.max("feeds").alias("feed_count"),
        count("gender").alias("gender_count"),
    )
    return profiles.selectExpr(
        "name", "winner.gender", "winner.feeds AS votes", "feed_count", "gender_count"
    )


def predict_gender(stored_names: DataFrame, files: DataFrame) -> DataFrame:
    """Predict 'F' or 'M' from spelling features for names in ``files`` that are not yet stored.

    Each stored name is one training example, labeled by majority vote across feeds, so common and
    rare names have equal weight. Gender values in ``files`` are ignored.
    """
    training_data = (
        stored_names.filter("name <> '' AND gender IN ('F', 'M')")
        .distinct()
        .groupBy("name")
        .agg(expr("sum(IF(gender = 'F', 1, -1)) AS lead"))
        .filter("lead <> 0")
        .selectExpr("name", "lead > 0 AS label")
    )
    unseen_names = (
        parse_name_rows(files)
        .filter("name <> ''")
        .select("name")
        .distinct()
        .join(stored_names.select("name").distinct(), "name", "left_anti")
    )
    scored = with_probability(
        _add_spelling_features(unseen_names),
        _add_spelling_features(training_data),
        "p_female",
        regularization=0.1,
    )
    return scored.selectExpr(
        "name", "p_female", "IF(p_female >= 0.5, 'F', 'M') AS predicted"
    )


def _add_spelling_features(names: DataFrame) -> DataFrame:
    """Hash the 1- to 4-letter suffixes and 2-letter prefix into ``features``, ignoring case and non-letters."""
    normalized_name = r"regexp_replace(lower(name), r'\P{L}', '')"
    affixes = [
        f"right({normalized_name}, {length}) || '>{length}'" for length in range(1, 5)
    ]
    affixes.append(f"'<' || left({normalized_name}, 2)")
    hashing_tf = HashingTF(
        inputCol="affixes", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(
        names.withColumn("affixes", expr(f"array({', '.join(affixes)})"))
    )
