"""Read fetched JSON post files and write posts as JSON Lines.

A payload must be a JSON array of objects, else its whole batch is rejected.  Each object
becomes a post: ``user`` is the batch's source, ``text`` its text and ``retweets`` the
``retweet_count`` field if present, else ``retweets``, truncated toward zero.  Objects
without a text or without both counts are rejected on their own.  Post order is
(batch_id, position in the array).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}
_OBJECT = "struct<text:string,retweet_count:double,retweets:double>"


def parse_posts(batches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(posts, rejected_batches, rejected_objects)``.

    posts: batch_id, position, user, text, retweets.  rejected_batches: batch_id, source,
    reason.  rejected_objects: batch_id, position, object, reason.
    """
    arr = F.from_json("payload", "array<string>", STRICT)
    # Text after the array would end the outer array early or add to it.
    alone = F.size(F.from_json(F.concat(F.lit("["), "payload", F.lit(",0]")), "array<string>", STRICT)) == 2
    all_objects = alone & F.forall(F.from_json("payload", "array<struct<none:string>>", STRICT), lambda item: item.isNotNull())
    tagged = batches.select("batch_id", "source", arr.alias("_items"),
                            F.coalesce(arr.isNotNull() & all_objects, F.lit(False)).alias("_ok"))
    rejected_batches = tagged.where(~F.col("_ok")).select(
        "batch_id", "source", F.when(F.col("_items").isNull(), "invalid_json").otherwise("not_objects").alias("reason"))
    items = tagged.where("_ok").select("batch_id", "source", F.posexplode("_items").alias("position", "object"))
    obj = F.from_json(F.col("object"), _OBJECT, STRICT)
    count = F.coalesce(obj["retweet_count"], obj["retweets"])
    parsed = items.select("batch_id", F.col("position").cast("int"), F.col("source").alias("user"),
                          "object", obj["text"].alias("text"), count.try_cast("int").alias("retweets"),
                          count.isNull().alias("_no_count"))
    good = F.col("text").isNotNull() & F.col("retweets").isNotNull()
    posts = parsed.where(good).select("batch_id", "position", "user", "text", "retweets")
    rejected_objects = parsed.where(~good).select(
        "batch_id", "position", "object",
        F.when(F.col("text").isNull(), "no_text").when(F.col("_no_count"), "no_count")
        .otherwise("count_out_of_range").alias("reason"))
    return posts, rejected_batches, rejected_objects


def posts_json(posts: DataFrame) -> DataFrame:
    """batch_id, position and ``json``: one JSON object with user, text and retweets per post."""
    return posts.select("batch_id", "position", F.to_json(F.struct("user", "text", "retweets")).alias("json"))


def write_posts_json(posts: DataFrame, path: str) -> None:
    """Write posts as JSON Lines files (one object with user, text, retweets per line) into ``path``."""
    posts.select("user", "text", "retweets").write.mode("overwrite").json(path)
