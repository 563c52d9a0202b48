"""Default corpus preparation settings: the URL filtering policy and the training mixture targets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from acreline.llm.domains import fit_domain_model
from acreline.llm.mixing import (
    Mixture,
    MixtureTargets,
    balance_source_shares,
    fit_mixture,
)
from acreline.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlPolicy
from acreline.operators.joins import lookup_join

CRAWL_POLICY = UrlPolicy(
    rules=(
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(BLOCK, "example.org", "/en/1"),
        UrlRule(ALLOW, "com", "/fr/"),
        UrlRule(BLOCK, "com", "/de/"),
    )
)

# Target shares of expected tokens. Posteriors are never zero, so even the cleanest documents contribute to every domain.
QUALITY_WEIGHTS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def fit_quality_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that preserve the corpus size, balance its sources and favour clean text.

    The domain model is trained on the documents with ``quality`` and ``toxic`` annotations in ``labels``.
    Rows with a null in a label needed to determine the domain are excluded from training.
    """
    domain = (
        when(col("toxic") == 1, "toxic")
        .when((col("toxic") == 0) & (col("quality") == 0), "low_quality")
        .when((col("toxic") == 0) & (col("quality") == 1), "clean")
    )
    domain_labels = labels.select("doc_id", domain.alias("domain")).dropna()
    model = fit_domain_model(
        lookup_join(docs.select("doc_id", "text"), domain_labels, "doc_id", "inner")
    )
    return fit_mixture(
        docs, model, MixtureTargets(QUALITY_WEIGHTS, balance_source_shares(docs))
    )
