"""Text jobs: dictionary segmentation of names and link text from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import name_tokens
from quarry.session import work_dir


def segment_names(df: DataFrame, col: str, lexicon: DataFrame | None = None, out: str = "tokens") -> DataFrame:
    """Add a token array to every record, keeping all other fields.

    Without a lexicon each Han character is a token and other letter or digit
    runs are words. With a lexicon (a one-column table of words) a name is
    cut left to right, always taking the longest lexicon word that starts at
    the current position, or one character when none does. Names meet the lexicon
    on the first two characters of a word (an equi-join), the rest is compared there, and the
    left-to-right cut runs as an ``aggregate`` over positions inside the JVM.
    """
    if lexicon is None:
        return df.withColumn(out, name_tokens(col))
    words = lexicon.select(F.col(lexicon.columns[0]).alias("_w")).where(F.length("_w") > 1).distinct()
    longest = words.agg(F.coalesce(F.max(F.length("_w")), F.lit(0))).first()[0]
    work_dir(df.sparkSession)
    keyed = df.withColumn("_rid", F.monotonically_increasing_id()).withColumn("_txt", F.coalesce(F.col(col), F.lit("")))
    keyed = keyed.checkpoint()
    n = F.length("_txt")
    head = lambda text: F.substring(text, 1, 2)
    starts = (keyed.where(n > 1).select("_rid", "_txt", F.explode(F.sequence(F.lit(0), n - 2)).alias("_p"))
              .select("_rid", "_p", F.substring("_txt", F.col("_p") + 1, F.lit(longest)).alias("_ahead"))
              .withColumn("_head", head("_ahead")))
    # Only the words found are shuffled, once for both groupings.
    hits = (starts.join(words.withColumn("_head", head("_w")), "_head").where(F.startswith("_ahead", "_w"))
            .select("_rid", "_p", F.length("_w").alias("_len")).repartition("_rid")
            .groupBy("_rid", "_p").agg(F.max("_len").alias("_len"))
            .groupBy("_rid").agg(F.map_from_entries(F.collect_list(F.struct("_p", "_len"))).alias("_best")))
    joined = keyed.join(hits, "_rid", "left")
    positions = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("toks"))

    def step(acc, p):
        length = F.coalesce(F.element_at(F.coalesce("_best", F.create_map().cast("map<int,int>")), p), F.lit(1))
        take = (p == acc["next"]) & (p < n)
        return F.when(take, F.struct((p + length).alias("next"),
                                     F.concat(acc["toks"], F.array(F.substring("_txt", p + 1, length))).alias("toks"))
                      ).otherwise(acc)

    cut = F.aggregate(positions, start, step)
    return joined.withColumn(out, cut["toks"]).drop("_rid", "_txt", "_best")


#: Character references that occur in link texts and addresses.
REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": "\u00a0", "&amp;": "&"}


def extract_link_text(pages: DataFrame, ancestor: str = "div", suffix: str | None = None) -> DataFrame:
    """Links (page_id, url, href, text) inside ``ancestor`` elements, optionally only texts ending with ``suffix``.

    A link may lie at any depth, also behind nested elements of the same name. Opening and closing
    tags are counted along the page; a closing tag without an opening one counts for
    nothing, and an element that is never closed reaches to the end. Comments and scripts
    are skipped; tags inside a link's text are removed. Only tags and links are shuffled, not pages.
    """
    plain = F.regexp_replace("html", r"(?is)<!--.*?-->|<script\b.*?</script\s*>", "")
    parts = F.regexp_extract_all(plain, F.lit(
        rf"(?is)<{ancestor}(?=[\s/>])[^>]*>|</{ancestor}\s*>|<a(?=[\s/>])[^>]*>.*?</a\s*>"), F.lit(0))
    along = Window.partitionBy("_page").orderBy("_at")
    step = F.when(F.col("link").rlike(r"(?i)^<a[\s/>]"), 0).when(F.startswith("link", F.lit("</")), -1).otherwise(1)
    links = (pages.select("page_id", "url", parts.alias("_parts"), F.monotonically_increasing_id().alias("_page"))
             .select("page_id", "url", "_page", F.posexplode("_parts").alias("_at", "link"))
             .withColumn("_step", step).withColumn("_sum", F.sum("_step").over(along))
             .withColumn("_depth", F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(along)))
             .where("_step = 0 AND _depth > 0"))
    href = F.regexp_extract("link", r"""(?is)^<a\b[^>]*?\bhref\s*=\s*["']?([^"'>]*)""", 1)
    text = F.trim(F.regexp_replace("link", r"(?s)<[^>]*>", ""))
    for reference, char in REFERENCES.items():
        href, text = F.replace(href, F.lit(reference), F.lit(char)), F.replace(text, F.lit(reference), F.lit(char))
    found = links.select("page_id", "url", href.alias("href"), text.alias("text"))
    return found.where(F.col("text").endswith(suffix)) if suffix else found


def annotate_json_lines(lines: DataFrame, schema: str, text_field: str, out_field: str = "tokens",
                        lexicon: DataFrame | None = None, keep_spaces: bool = True) -> DataFrame:
    """Parse JSON Lines records, add a token array for one text field, render them back.

    ``lines`` has one JSON object per row in ``value``. The record keeps all
    its fields; ``out_field`` is appended. Returns (value) ready to be written
    as text. Without ``keep_spaces`` tokens that are a single space are dropped.
    """
    parsed = lines.select(F.from_json("value", schema).alias("rec"),
                          F.get_json_object("value", f"$.{text_field}").alias("_text"))
    segmented = segment_names(parsed, "_text", lexicon, out="_tokens")
    tokens = F.col("_tokens") if keep_spaces else F.filter("_tokens", lambda token: token != " ")
    return segmented.select(F.to_json(F.col("rec").withField(out_field, tokens)).alias("value"))
