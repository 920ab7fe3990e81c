"""Binary classification with MLlib."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quayline.operators.reuse import cached


def with_probability(
    df: DataFrame, labeled_df: DataFrame, output_col: str, regularization: float
) -> DataFrame:
    """Fit a logistic regression on ``labeled_df`` and add the positive-class probability to ``df``.

    Both DataFrames need a ``features`` vector, and ``labeled_df`` also needs a boolean ``label``. If
    either class is missing, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    with cached(
        labeled_df.selectExpr("features", "CAST(label AS DOUBLE) AS label")
    ) as training_df:
        total_count, positive_count = training_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if positive_count in (0, total_count):
            return df.withColumn(
                output_col, lit((positive_count + 1) / (total_count + 2))
            )
        model = LogisticRegression(regParam=regularization, tol=1e-4).fit(training_df)
    # Round off floating-point noise caused by the order of partial sums during training.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(df).select(*df.columns, probability.alias(output_col))
