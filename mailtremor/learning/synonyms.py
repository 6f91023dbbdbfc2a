"""Find synonym candidates for keywords by distributional similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline

from mailtremor.functions.arrays import adjacent_pairs
from mailtremor.operators.cleaning import with_tokens
from mailtremor.operators.joins import ROWS_PER_TASK, HotKeys, broadcast_if_small
from mailtremor.operators.ranking import get_top_n
from mailtremor.sources.scratch import materialize, materialize_and_measure

# Raising context counts to this power reduces the bias of PMI towards rare contexts.
_CONTEXT_SMOOTHING = 0.75


def find_similar_tokens(
    mail: DataFrame,
    keywords: DataFrame,
    stop_list: DataFrame,
    *,
    n: int = 10,
    min_contexts: int = 5,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the top `n` tokens for each `keyword`, ranked by the cosine `similarity` of their context vectors.

    Each token is represented by its positive pointwise mutual information (PPMI) with the tokens
    directly to its left and to its right (Levy, Goldberg and Dagan, "Improving distributional
    similarity with lessons learned from word embeddings", TACL 2015). The vectors are stored as a sparse
    table, so the vocabulary may be of any size, and only the keywords are compared with the other tokens.
    Candidates with fewer than `min_contexts` distinct contexts are excluded as unreliable.
    """
    bigram_counts = materialize(
        with_tokens(mail, stop_list)
        .select(inline(adjacent_pairs("tokens")))
        .groupBy("left", "right")
        .agg(count("*").alias("together"))
    )
    cooccurrences = bigram_counts.selectExpr(
        "stack(2, left, right, 1, right, left, -1) AS (token, context, side)",
        "together",
    )
    token_totals, metrics = materialize_and_measure(
        cooccurrences.groupBy("token").agg(
            count("*").alias("contexts"), F.sum("together").alias("uses")
        ),
        widest=F.max("contexts"),
        smoothed=F.sum(F.pow("uses", _CONTEXT_SMOOTHING)),
    )
    hot_keys = HotKeys.among(
        token_totals.select("token", "contexts"), metrics["widest"], rows_per_task
    )
    context_prob = F.pow("uses", _CONTEXT_SMOOTHING) / metrics["smoothed"] / 2
    contexts = token_totals.select(
        col("token").alias("context"), context_prob.alias("chance")
    )
    with_totals = hot_keys.join(
        cooccurrences, token_totals, "token", spread_by="context"
    )
    ppmi_vectors = materialize(
        hot_keys.join(with_totals, contexts, "context", spread_by="token")
        .selectExpr(
            "token",
            "context",
            "side",
            "contexts",
            "ln(together / uses / chance) AS weight",
        )
        .filter("weight > 0")
    )
    norms = ppmi_vectors.groupBy("token").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    keyword_tokens = broadcast_if_small(keywords.select("token"), cheap=True)
    keyword_vectors = ppmi_vectors.join(
        broadcast_if_small(norms.join(keyword_tokens, "token", "left_semi")), "token"
    ).selectExpr(
        "token AS keyword",
        "context",
        "side AS keyword_side",
        "weight / length AS unit_weight",
    )
    similarities = (
        hot_keys.join(
            ppmi_vectors.filter(col("contexts") >= min_contexts),
            keyword_vectors,
            "context",
            spread_by="token",
        )
        .filter("side = keyword_side AND token <> keyword")
        .groupBy("keyword", "token")
        .agg(expr("sum(weight * unit_weight) AS product"))
        .join(norms, "token")
        .selectExpr("keyword", "token", "round(product / length, 6) AS similarity")
    )
    ranked = get_top_n(similarities, n, [desc("similarity"), "token"], by=["keyword"])
    return ranked.select("keyword", "rank", "token", "similarity")
