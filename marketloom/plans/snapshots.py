"""Jobs over the snapshot log: quarantine, table decoding and typed datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import exchange_date, safe_divide
from ..session import cut_lineage, prepare, table_dir
from ..sources import landing
from ..sources import snapshots as snap
from ..sources.sinks import append_new_keys, overwrite_table, read_table

CELL_COLUMNS = ["snapshot_id", "ticker", "dataset", "fetched_at", "row_pos", "row_key",
                "column_name", "cell_number", "cell_text"]


def decoded_snapshots(spark: SparkSession, root: str, datasets: list[str] | None = None) -> DataFrame:
    """Snapshots with their decode result, materialized once: the decode is
    the expensive (Python) step and the jobs read it several times. With
    ``datasets`` the filter is pushed into the scan, so only those payloads
    are decoded."""
    prepare(spark)
    snaps = landing.read_snapshots(spark, root)
    if datasets is not None:
        snaps = snaps.where(F.col("dataset").isin(datasets))
    return cut_lineage(snap.with_decoded(snaps))


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_d.reason").isNotNull()).select(
        "snapshot_id", "ticker", "dataset", F.col("_d.reason").alias("reason"),
        F.length("payload").cast("int").alias("payload_length"))


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_d.reason").isNull())


def table_cells(decoded: DataFrame, keep_type: bool = False) -> DataFrame:
    """One row per table cell of valid table payloads."""
    t = valid(decoded).where(F.col("_d.kind") == "table")
    cells = t.select("snapshot_id", "ticker", "dataset", "fetched_at", F.inline("_d.cells"))
    cols = CELL_COLUMNS + (["cell_type"] if keep_type else [])
    return cells.select(*cols)


def quarantine_bad_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_snapshots(spark, root)
    path = overwrite_table(quarantine(decoded), table_dir(spark, root, "snapshot_quarantine"))
    return spark.read.parquet(path)


def decode_snapshot_tables_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_snapshots(spark, root)
    overwrite_table(quarantine(decoded), table_dir(spark, root, "snapshot_quarantine"))
    cells = table_cells(decoded)
    path = overwrite_table(cells, table_dir(spark, root, "snapshot_cells"), partition_by=["dataset"])
    return spark.read.schema(cells.schema).parquet(path).select(*CELL_COLUMNS)


def snapshot_log_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append landed snapshots to the per-dataset log exactly once: rows whose
    snapshot_id is already logged are skipped, so reruns and resumed runs add
    no duplicates."""
    prepare(spark)
    landed = landing.read_snapshots(spark, root)
    path = append_new_keys(spark, landed, table_dir(spark, root, "snapshot_log"), ["snapshot_id"],
                           partition_by=["dataset"])
    return read_table(spark, path).select("snapshot_id", "ticker", "dataset", "fetched_at", "payload")


# --- typed datasets from table cells ----------------------------------------

def _cells_of(spark, root, dataset: str, latest_only: bool = False, keep_type: bool = False) -> DataFrame:
    decoded = decoded_snapshots(spark, root, [dataset])
    cells = table_cells(decoded, keep_type=keep_type).where(F.col("dataset") == dataset)
    if latest_only:
        snaps = valid(decoded).where(F.col("dataset") == dataset)
        cells = cells.join(snap.latest_snapshot_ids(snaps), ["ticker", "snapshot_id"], "left_semi")
    return cells


def _number(name: str) -> F.Column:
    return F.max(F.when(F.col("column_name") == name, F.col("cell_number")))


def _text(name: str) -> F.Column:
    return F.max(F.when(F.col("column_name") == name, F.col("cell_text")))


def major_holder_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_snapshots(spark, root, ["major_holders"])
    tables = valid(decoded).where((F.col("dataset") == "major_holders") & (F.col("_d.kind") == "table"))
    cells = table_cells(decoded).where((F.col("dataset") == "major_holders") & (F.col("column_name") == "Value"))

    def metric(key):
        return F.max(F.when(F.col("row_key") == key, F.col("cell_number")))
    per = cells.groupBy("snapshot_id").agg(
        metric("insidersPercentHeld").alias("insiders_pct_held"),
        metric("institutionsPercentHeld").alias("institutions_pct_held"),
        metric("institutionsFloatPercentHeld").alias("institutions_float_pct_held"),
        metric("institutionsCount").try_cast("bigint").alias("institutions_count"))
    return tables.select("snapshot_id", "ticker", "fetched_at").join(per, "snapshot_id", "left")


def fund_holder_positions_job(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells_of(spark, root, "mutualfund_holders", latest_only=True)
    rows = cells.groupBy("ticker", "snapshot_id", "row_pos").agg(
        _text("Date Reported").alias("_dr"), _text("Holder").alias("holder"),
        _number("pctHeld").alias("pct_held"), _number("Shares").alias("_sh"), _number("Value").alias("_v"))
    return rows.select("ticker", "snapshot_id", "row_pos",
                       F.try_to_date(F.substring("_dr", 1, 10), "yyyy-MM-dd").alias("date_reported"),
                       "holder", "pct_held", F.col("_sh").try_cast("bigint").alias("shares"),
                       F.col("_v").try_cast("bigint").alias("value"))


def analyst_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells_of(spark, root, "recommendations", latest_only=True)
    names = {"strong_buy": "strongBuy", "buy": "buy", "hold": "hold", "sell": "sell", "strong_sell": "strongSell"}
    rows = cells.groupBy("ticker", "snapshot_id", "row_pos").agg(
        _text("period").alias("period"), *[_number(v).try_cast("bigint").alias(k) for k, v in names.items()])
    total = sum((F.coalesce(F.col(k), F.lit(0)) for k in names), F.lit(0)).cast("bigint")
    return rows.select("ticker", "period", *names.keys(), total.alias("total"), "snapshot_id")


def earnings_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells_of(spark, root, "earnings_estimate", latest_only=True)
    rows = cells.groupBy("ticker", "snapshot_id", "row_pos").agg(
        F.first("row_key").alias("horizon"),
        _number("numberOfAnalysts").try_cast("bigint").alias("number_of_analysts"),
        _number("avg").alias("avg"), _number("low").alias("low"), _number("high").alias("high"),
        _number("yearAgoEps").alias("year_ago_eps"), _number("growth").alias("growth"))
    return rows.select("ticker", "horizon", "number_of_analysts", "avg", "low", "high", "year_ago_eps",
                       "growth", "snapshot_id")


def earnings_dates_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ticker, announcement instant); the latest snapshot's row wins,
    so upserting snapshots in any order gives the same table."""
    cells = _cells_of(spark, root, "earnings_dates")
    rows = cells.groupBy("ticker", "snapshot_id", "fetched_at", "row_pos").agg(
        F.first("row_key").alias("_key"), _number("EPS Estimate").alias("eps_estimate"),
        _number("Reported EPS").alias("reported_eps"), _number("Surprise(%)").alias("surprise_pct"))
    rows = rows.withColumn("announced_at", snap.parse_instant(F.col("_key"))).where(F.col("announced_at").isNotNull())
    payload = F.struct("eps_estimate", "reported_eps", "surprise_pct")
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "snapshot_id", F.col("row_pos"))
    best = rows.groupBy("ticker", "announced_at").agg(F.max_by(payload, order).alias("w"))
    return best.select("ticker", "announced_at", exchange_date("announced_at").alias("announce_date"),
                       "w.eps_estimate", "w.reported_eps", "w.surprise_pct",
                       F.col("w.reported_eps").isNotNull().alias("reported"))


def esg_scores_job(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells_of(spark, root, "sustainability", latest_only=True, keep_type=True).where(
        F.col("column_name") == "esgScores")
    t = F.col("cell_type")
    rng = F.from_json(F.when(t == "object", F.col("cell_text")), "struct<min:double,avg:double,max:double>")
    return cells.select(
        "ticker", F.col("row_key").alias("metric"),
        F.when(t == "number", F.col("cell_number")).alias("value_number"),
        F.when(t == "string", F.col("cell_text")).alias("value_text"),
        F.when(t == "bool", F.col("cell_text") == "true").alias("value_flag"),
        F.from_json(F.when(t == "list", F.col("cell_text")), "array<string>").alias("value_list"),
        rng.getField("min").alias("range_min"), rng.getField("avg").alias("range_avg"),
        rng.getField("max").alias("range_max"), "snapshot_id")


# --- object and list payloads -----------------------------------------------

def _objects(spark, root, dataset: str) -> DataFrame:
    decoded = decoded_snapshots(spark, root, [dataset])
    return valid(decoded).where((F.col("dataset") == dataset) & (F.col("_d.kind") == "object"))


INFO_SCHEMA = ("struct<longName:string,sector:string,country:string,currency:string,"
               "financialCurrency:string,fullTimeEmployees:string,marketCap:string,sharesOutstanding:string,"
               "companyOfficers:array<struct<name:string,title:string,age:string,totalPay:string>>>")


def _to_long(c: F.Column) -> F.Column:
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def company_profiles_latest_job(spark: SparkSession, root: str) -> DataFrame:
    info = _objects(spark, root, "info").withColumn("j", F.from_json("payload", INFO_SCHEMA))
    latest = snap.latest_snapshot_ids(info)
    best = info.join(latest, ["ticker", "snapshot_id"], "left_semi")
    return best.select(
        "ticker", "snapshot_id", F.col("j.longName").alias("long_name"), F.col("j.sector").alias("sector"),
        F.col("j.country").alias("country"), F.col("j.currency").alias("currency"),
        F.col("j.financialCurrency").alias("financial_currency"),
        _to_long(F.col("j.fullTimeEmployees")).alias("full_time_employees"),
        _to_long(F.col("j.marketCap")).alias("market_cap"),
        _to_long(F.col("j.sharesOutstanding")).alias("shares_outstanding"),
        F.coalesce(F.size("j.companyOfficers"), F.lit(0)).cast("int").alias("n_officers"))


def company_officers_job(spark: SparkSession, root: str) -> DataFrame:
    info = _objects(spark, root, "info").withColumn("j", F.from_json("payload", INFO_SCHEMA))
    off = info.select("snapshot_id", "ticker", F.posexplode("j.companyOfficers").alias("officer_pos", "o"))
    return off.select("snapshot_id", "ticker", F.col("officer_pos").cast("int"),
                      F.col("o.name").alias("name"), F.col("o.title").alias("title"),
                      _to_long(F.col("o.age")).cast("int").alias("age"),
                      _to_long(F.col("o.totalPay")).alias("total_pay"))


NEWS_SCHEMA = ("struct<data:array<struct<uuid:string,title:string,publisher:string,link:string,"
               "providerPublishTime:string,thumbnail:struct<resolutions:array<string>>,"
               "relatedTickers:array<string>>>>")


def news_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles: the latest snapshot's sighting describes the article;
    related tickers are the union over every sighting."""
    news = _objects(spark, root, "news").withColumn("j", F.from_json("payload", NEWS_SCHEMA))
    sight = news.select("snapshot_id", "ticker", "fetched_at", F.posexplode("j.data").alias("pos", "a"))
    sight = sight.where(F.col("a.uuid").isNotNull())
    chosen = F.struct(F.col("a.title").alias("title"), F.col("a.publisher").alias("publisher"),
                      F.col("a.link").alias("link"),
                      F.timestamp_seconds(_to_long(F.col("a.providerPublishTime"))).alias("published_at"),
                      F.coalesce(F.size("a.thumbnail.resolutions"), F.lit(0)).cast("int").alias("n_thumbnails"))
    order = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", "snapshot_id", (-F.col("pos")))
    per = sight.groupBy(F.col("a.uuid").alias("uuid")).agg(
        F.max_by(chosen, order).alias("c"), F.count(F.lit(1)).alias("n_sightings"))
    # Related tickers are de-duplicated per (article, ticker) before they are
    # gathered, so an article seen in many snapshots gathers each ticker once.
    tickers = sight.select(F.col("a.uuid").alias("uuid"), F.explode(F.array_union(
        F.coalesce(F.col("a.relatedTickers"), F.array().cast("array<string>")), F.array(F.col("ticker"))))
        .alias("t")).where(F.col("t").isNotNull()).distinct()
    related = tickers.groupBy("uuid").agg(F.sort_array(F.collect_list("t")).alias("related_tickers"))
    out = per.join(related, "uuid", "left")
    return out.select("uuid", "c.title", "c.publisher", "c.link", "c.published_at",
                      F.coalesce("related_tickers", F.array().cast("array<string>")).alias("related_tickers"),
                      "n_sightings", "c.n_thumbnails")


FILINGS_SCHEMA = ("struct<data:array<struct<date:string,type:string,title:string,edgarUrl:string,"
                  "exhibits:map<string,string>>>>")


def filing_exhibits_job(spark: SparkSession, root: str) -> DataFrame:
    fil = _objects(spark, root, "sec_filings").withColumn("j", F.from_json("payload", FILINGS_SCHEMA))
    f = fil.select("snapshot_id", "ticker", F.posexplode("j.data").alias("filing_pos", "f"))
    ex = f.select("snapshot_id", "ticker", "filing_pos", "f",
                  F.explode_outer("f.exhibits").alias("exhibit_key", "exhibit_url"))
    return ex.select("snapshot_id", "ticker", F.col("filing_pos").cast("int"),
                     F.try_to_date(F.substring("f.date", 1, 10), "yyyy-MM-dd").alias("filing_date"),
                     F.col("f.type").alias("filing_type"), F.col("f.title").alias("title"),
                     F.col("f.edgarUrl").alias("edgar_url"), "exhibit_key", "exhibit_url")


TARGET_FIELDS = ["current", "low", "high", "mean", "median"]


def price_targets_latest_job(spark: SparkSession, root: str) -> DataFrame:
    pt = _objects(spark, root, "analyst_price_targets").withColumn(
        "m", F.from_json("payload", "map<string,string>"))
    has_any = F.lit(False)
    for k in TARGET_FIELDS:
        has_any = has_any | F.map_contains_key("m", k)
    pt = pt.where(has_any)
    best = pt.join(snap.latest_snapshot_ids(pt), ["ticker", "snapshot_id"], "left_semi")
    vals = {k: F.col("m").getItem(k).try_cast("double") for k in TARGET_FIELDS}
    vals = {k: F.when(~F.isnan(v), v) for k, v in vals.items()}
    out = best.select("ticker", "snapshot_id", *[v.alias(k) for k, v in vals.items()])
    return out.withColumn("upside", safe_divide(F.col("mean"), F.col("current")) - 1)


SHARES_SCHEMA = "struct<index:array<string>,data:array<string>>"


def share_count_series(decoded: DataFrame) -> DataFrame:
    """Both encodings of a shares series to (snapshot, position, instant, count)."""
    sh = valid(decoded).where((F.col("dataset") == "shares") & (F.col("_d.kind") == "object"))
    sh = sh.withColumn("j", F.from_json("payload", SHARES_SCHEMA))
    split = sh.where(F.col("j.index").isNotNull()).select(
        "snapshot_id", "ticker", F.size("j.index").alias("_ni"), F.coalesce(F.size("j.data"), F.lit(0)).alias("_nd"),
        F.posexplode(F.arrays_zip(F.col("j.index").alias("k"), F.col("j.data").alias("v"))).alias("entry_pos", "e"))
    # arrays_zip pads the shorter array; pairs exist only up to the shorter length
    split = split.where(F.col("entry_pos") < F.least("_ni", "_nd"))
    split = split.select("snapshot_id", "ticker", "entry_pos", F.col("e.k").alias("k"), F.col("e.v").alias("v"))
    recs = sh.where(F.col("j.index").isNull() & F.col("j.data").isNotNull()).select(
        "snapshot_id", "ticker", F.posexplode("j.data").alias("entry_pos", "r"))
    recs = recs.withColumn("r", F.from_json("r", "map<string,string>")).select(
        "snapshot_id", "ticker", "entry_pos", F.col("r").getItem("index").alias("k"), F.col("r").getItem("0").alias("v"))
    both = split.unionByName(recs)
    ts = snap.parse_instant(F.col("k"))
    return both.select("snapshot_id", "ticker", F.col("entry_pos").cast("int"), ts.alias("reported_at"),
                       exchange_date(ts).alias("trade_date"), _to_long(F.col("v")).alias("shares"))


def share_count_series_job(spark: SparkSession, root: str) -> DataFrame:
    return share_count_series(decoded_snapshots(spark, root, ["shares"]))


def encode_series_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode each share-count snapshot as a JSON object keyed by UTC
    timestamp when its timestamps are unique, else as a list of records."""
    s = share_count_series(decoded_snapshots(spark, root, ["shares"])).where(F.col("reported_at").isNotNull())
    s = s.withColumn("k", F.date_format("reported_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    g = s.groupBy("snapshot_id", "ticker").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_distinct("k").alias("_nd"),
        F.array_sort(F.collect_list(F.struct("entry_pos", F.col("k").alias("index"),
                                             F.col("shares").alias("value")))).alias("_e"))
    as_object = F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(e["index"], e["value"]))),
                          {"ignoreNullFields": "false"})
    as_records = F.to_json(F.transform("_e", lambda e: F.struct(e["index"].alias("index"),
                                                                 e["value"].alias("value"))), {"ignoreNullFields": "false"})
    unique = F.col("_nd") == F.col("n_entries")
    return g.select("snapshot_id", "ticker", "n_entries",
                    F.when(unique, "object").otherwise("records").alias("encoding"),
                    F.when(unique, as_object).otherwise(as_records).alias("document"))
