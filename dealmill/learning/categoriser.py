"""Predict a deal's category from its text, so that mislabelled deals can still be found."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from dealmill.operators.taxonomy import filter_subcategories
from dealmill.session import checkpoint

# Labelled deals whose ID is divisible by this value are held out to measure accuracy.
TEST_ID_DIVISOR = 5
# The model stores one weight per category and hashed word feature, and every task holds a copy.
WORD_FEATURES = 2**14


def assign_splits(catalogue: DataFrame, categories: DataFrame) -> DataFrame:
    """Set ``role`` to 'train' or 'test' for deals in a known subcategory, else 'unlabelled'."""
    subcategories = filter_subcategories(categories).selectExpr(
        "slug as category", "true as listed"
    )
    split = (
        when(col("listed").isNull(), "unlabelled")
        .when(col("id") % TEST_ID_DIVISOR == 0, "test")
        .otherwise("train")
    )
    text = concat_ws(" ", "title", "description")
    joined = catalogue.join(subcategories, "category", "left")
    return joined.select("id", "category", split.alias("role"), text.alias("text"))


def train_categoriser(
    examples: DataFrame, num_features: int = WORD_FEATURES
) -> PipelineModel:
    """Fit a naive Bayes model that predicts ``category`` from ``text`` and outputs ``predicted``.

    Classes are highly imbalanced, and most words are marketing copy common to all of them.
    Complement naive Bayes (Rennie et al., 2003) handles both by estimating each class's weights
    from all the other classes.
    """
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(modelType="complement", smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def predict_categories(
    catalogue: DataFrame, categories: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return every deal with its split and ``predicted`` category, plus the test set accuracy."""
    deals = checkpoint(assign_splits(catalogue, categories))
    examples = deals.filter("role = 'train'")
    if examples.isEmpty():
        return (
            deals.selectExpr("id", "category", "role", "string(null) as predicted"),
            None,
        )
    scored = train_categoriser(examples).transform(deals)
    predictions = checkpoint(scored.select("id", "category", "role", "predicted"))
    accuracy = predictions.filter("role = 'test'").selectExpr(
        "avg(int(predicted = category))"
    )
    return predictions, accuracy.first()[0]
