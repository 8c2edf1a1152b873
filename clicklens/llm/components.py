"""Connected components of a graph whose links never leave the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_output_dir


def _written(links: DataFrame, folder: str) -> DataFrame:
    links.write.parquet(folder)
    return links.sparkSession.read.parquet(folder)


def _stars(links: DataFrame) -> tuple[int, int]:
    """Links and how many of them lead to a node that itself has a smaller one."""
    lower = links.select(F.col("high").alias("low")).distinct()
    return links.count(), links.join(lower, "low", "left_semi").count()


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, root) for every linked node; root is the least node that it can reach.

    ``links`` has two columns of one orderable type, each row a link in either
    direction; self-links and repeated rows do no harm.  Links are rewired
    towards the least neighbour until every component is a star, in rounds
    that each write the remaining links to the shared folder.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    folder = new_output_dir(links.sparkSession, job)
    a, b = links.columns
    rest = _written(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{folder}/0")
    step = 0
    while _stars(rest)[1] or rest.groupBy("high").count().where("count > 1").limit(1).count():
        both = rest.union(rest.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m")) \
            .select("node", F.least("node", "m").alias("least"))
        wide = both.join(least, both["high"] == least["node"]).where("low > high") \
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = wide.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        near = wide.join(least, wide["high"] == least["node"])
        near = near.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low") \
            .union(least.select("node", "least")).distinct()
        step += 1
        rest = _written(near, f"{folder}/{step}")
    return rest.select(F.col("high").alias("node"), F.col("low").alias("root")) \
        .union(rest.select("low", "low").distinct())
