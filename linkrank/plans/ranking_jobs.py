"""Ranking jobs: the four rules end to end, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.times import now_utc, parse_instant, utc
from linkrank.operators import local_ranks, pagerank, variants
from linkrank.operators.runs import compare_runs, long_form
from linkrank.operators.snapshot import both_latest, latest_by_id, latest_by_time, snapshot_as_of
from linkrank.operators.stats import approx_quantiles, describe
from linkrank.operators.topk import top_k
from linkrank.plans.common import (dump_records, output_dir, parse_and_quarantine, parse_cutoff,
                                   parse_rounds, revisions, table_path)
from linkrank.plans.graph_jobs import (LATEST_SNAPSHOT_SQL, YEAR_CUTOFFS, merge_into_snapshot,
                                       snapshot_as_of_sql)
from linkrank.session import checkpoint_root
from linkrank.sources.dump import (classify_records, read_dump_text, record_categories,
                                   write_parsed)
from linkrank.sources.results import (LoadedState, load_rank_results, load_rank_state,
                                      read_state_files)
from linkrank.sources.sinks import (latest_version, new_version, write_adjacency_json, write_pairs,
                                    write_rank_state, write_ranks, write_table)

VARIANT_COLUMNS = {"dedup": "pr_dedup", "as_of": "pr_as_of", "voted_only": "pr_voted_only",
                   "multigraph": "pr_multigraph"}


def rank_latest_dedup(spark: SparkSession, data_dir: str, rounds=10,
                      out_dir: str | None = None, parsed: str | None = None) -> DataFrame:
    """Ranks of the latest graph by id, one vote per distinct target,
    self-links voting; written as ``title score`` lines (a new version of
    ``out_dir/ranks``)."""
    n = parse_rounds(rounds)
    out = output_dir(spark, out_dir, "rank_latest_dedup")
    ranks = variants.rank_dedup(parse_and_quarantine(spark, data_dir, out, parsed).revisions, n)
    write_ranks(ranks, f"{out}/ranks")
    return ranks


def rank_dedup_float_exact(spark: SparkSession, data_dir: str, rounds=10,
                           out_dir: str | None = None, parsed: str | None = None) -> DataFrame:
    """The dedup rule in 32-bit floats, printed as a cluster job that keeps
    scores as floats prints them: ``title score`` with the float's shortest
    decimal form (``0.14999998``, ``1.0E-5``). The last digits may differ from
    that job's: its own depend on the order in which votes arrive.

    Returns ``title`` and ``rank`` as a float, and writes the lines as a new version
    of ``out_dir/ranks``. Votes are summed in double precision and rounded once.
    """
    n = parse_rounds(rounds)
    out = output_dir(spark, out_dir, "rank_dedup_float_exact")
    revs = parse_and_quarantine(spark, data_dir, out, parsed).revisions
    g = pagerank.prepare_graph(variants.dedup_graph(latest_by_id(revs)))
    ranks = pagerank.iterate(g, variants.articles_at(g), n, prepared=True, single_precision=True)
    ranks.select(F.concat_ws(" ", "title", F.col("rank").cast("string"))).write.mode(
        "errorifexists").text(new_version(f"{out}/ranks"))
    return ranks


def rank_as_of(spark: SparkSession, data_dir: str, cutoff=None, rounds=10,
               out_dir: str | None = None, parsed: str | None = None) -> DataFrame:
    """Ranks of the graph as it stood at ``cutoff`` (default: now), written
    as ``title score`` lines from the highest score down."""
    n = parse_rounds(rounds)
    at = parse_cutoff(cutoff, now_utc())
    out = output_dir(spark, out_dir, "rank_as_of")
    ranks = variants.rank_as_of(parse_and_quarantine(spark, data_dir, out, parsed).revisions, at, n)
    write_ranks(ranks, f"{out}/ranks", order="rank")
    return ranks


def rank_voted_only(spark: SparkSession, data_dir: str, rounds=10,
                    out_dir: str | None = None, parsed: str | None = None) -> DataFrame:
    """Ranks of raw latest link lists where a page keeps a score only while
    voted for; written as unordered ``(title,score)`` lines to a new folder."""
    n = parse_rounds(rounds)
    out = output_dir(spark, out_dir, "rank_voted_only")
    revs = parse_and_quarantine(spark, data_dir, out, parsed).revisions
    ranks = variants.rank_voted_only(revs, n)
    write_pairs(ranks, "title", "rank", f"{out}/pairs")
    return ranks


def rank_multigraph(spark: SparkSession, data_dir: str, rounds=20, damping: float = 0.85,
                    initial: float = 1.0, out_dir: str | None = None,
                    parsed: str | None = None) -> DataFrame:
    """Ranks where repeated links weigh more and every page starts at
    ``initial``; exports the adjacency lists as JSON lines and the scores as
    ``title score`` lines, both ordered by title."""
    n = parse_rounds(rounds, 20)
    out = output_dir(spark, out_dir, "rank_multigraph")
    revs = parse_and_quarantine(spark, data_dir, out, parsed).revisions
    # The prepared graph is stored, so the snapshot is chosen once for both outputs.
    g = pagerank.prepare_graph(variants.multigraph_graph(latest_by_id(revs)))
    write_adjacency_json(g.where(F.col("article")).select("title", "links"), f"{out}/adjacency")
    ranks = variants.rank_all_links(g, n, damping, initial)
    write_ranks(ranks, f"{out}/ranks", order="title")
    return ranks


def top_ranked_as_of(spark: SparkSession, data_dir: str, cutoff=None, rounds=10,
                     k: int = 100) -> DataFrame:
    """The ``k`` highest point-in-time scores at ``cutoff`` (default
    2006-01-01T00:00:00Z), ties by title, numbered from 1."""
    ranks = variants.rank_as_of(revisions(spark, data_dir), parse_cutoff(cutoff, utc(2006)),
                                parse_rounds(rounds))
    return top_k(ranks, k, [F.desc("rank"), F.asc("title")]).select("position", "title", "rank")


def rank_as_of_series(spark: SparkSession, data_dir: str, rounds=10) -> DataFrame:
    """Point-in-time scores at each new year 2002 to 2008, all cutoffs
    ranked together in one loop keyed by cutoff."""
    ranks = variants.rank_as_of_many(revisions(spark, data_dir), YEAR_CUTOFFS, parse_rounds(rounds))
    return ranks.select("cutoff", "title", "rank")


def rank_change_between_cutoffs(spark: SparkSession, data_dir: str, before=None, after=None,
                                rounds=10) -> DataFrame:
    """Each page's point-in-time score at two instants and the change."""
    b = parse_cutoff(before, utc(2006))
    a = parse_cutoff(after, utc(2007))
    if a == b:
        raise ValueError("the two cutoffs must differ")
    ranks = variants.rank_as_of_many(revisions(spark, data_dir), [b, a], parse_rounds(rounds))
    wide = ranks.groupBy("title").agg(
        F.max(F.when(F.col("cutoff") == F.lit(b), F.col("rank"))).alias("rank_before"),
        F.max(F.when(F.col("cutoff") == F.lit(a), F.col("rank"))).alias("rank_after"))
    return wide.select("title", "rank_before", "rank_after",
                       (F.col("rank_after") - F.col("rank_before")).alias("change"))


def _as_of_graph(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    revs = revisions(spark, data_dir)
    snap = latest_by_time(revs) if cutoff is None else snapshot_as_of(revs, cutoff)
    return pagerank.prepare_graph(variants.as_of_graph(snap))


def rank_contributions(spark: SparkSession, data_dir: str, cutoff=None, rounds=10) -> DataFrame:
    """Each cleaned link's vote in the last round of a point-in-time ranking
    (default cutoff 2007-01-01T00:00:00Z): the voter's score after the
    round before, divided by its cleaned out-degree."""
    n = parse_rounds(rounds)
    if n < 1:
        raise ValueError("votes exist only for one round or more")
    g = _as_of_graph(spark, data_dir, parse_cutoff(cutoff, utc(2007)))
    before = pagerank.iterate(g, variants.articles_at(g), n - 1, prepared=True)
    return pagerank.rank_votes(before, g)


def rank_as_of_converged(spark: SparkSession, data_dir: str, cutoff=None, epsilon: float = 1e-6,
                         max_rounds: int = 100) -> DataFrame:
    """Point-in-time ranking run until the largest score change of a round
    (a page new in that round counting its full score) is below
    ``epsilon``, or ``max_rounds`` rounds. Reports the rounds run."""
    g = _as_of_graph(spark, data_dir, parse_cutoff(cutoff, utc(2007)))
    ran = {"rounds": 0}

    def converged(i: int, before: DataFrame, after: DataFrame) -> bool:
        ran["rounds"] = i
        moved = pagerank.round_residuals(before, after).select("max_change").first()[0]
        return moved < epsilon

    ranks = pagerank.iterate(g, variants.articles_at(g), max_rounds, stop=converged,
                             prepared=True)
    return ranks.select("title", "rank", F.lit(ran["rounds"]).cast("int").alias("rounds"))


def rank_round_residuals(spark: SparkSession, data_dir: str, rounds=20) -> DataFrame:
    """Per round of the point-in-time rule over all revisions: pages with a
    score, their total, and the L1 and largest change from the round
    before."""
    g = _as_of_graph(spark, data_dir, None)
    rows: list[DataFrame] = []

    def record(i: int, before: DataFrame, after: DataFrame) -> None:
        rows.append(pagerank.round_residuals(before, after)
                    .select(F.lit(i).cast("int").alias("round"), "*"))

    pagerank.iterate(g, variants.articles_at(g), parse_rounds(rounds, 20), observe=record,
                     prepared=True)
    if not rows:
        return spark.createDataFrame(
            [], "round int, pages bigint, total_rank double, l1_change double, max_change double")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def rank_trace(spark: SparkSession, data_dir: str, rounds=20, every: int = 10,
               damping: float = 0.85, initial: float = 1.0) -> DataFrame:
    """Scores of every page after each round divisible by ``every``, under
    the multigraph rule."""
    if every < 1:
        raise ValueError("every must be 1 or more")
    revs = revisions(spark, data_dir)
    g = pagerank.prepare_graph(variants.multigraph_graph(latest_by_id(revs)))
    start = variants.pages_of(g).select("title", F.lit(float(initial)).alias("rank"))
    kept: list[DataFrame] = []

    def record(i: int, before: DataFrame, after: DataFrame) -> None:
        if i % every == 0:
            kept.append(after.select(F.lit(i).cast("int").alias("iteration"), "title", "rank"))

    pagerank.iterate(g, start, parse_rounds(rounds, 20), damping, observe=record, prepared=True)
    if not kept:
        return spark.createDataFrame([], "iteration int, title string, rank double")
    out = kept[0]
    for r in kept[1:]:
        out = out.unionByName(r)
    return out


def mean_rank(spark: SparkSession, data_dir: str, rounds=20) -> DataFrame:
    """Number of pages and mean score after the multigraph rule's rounds."""
    ranks = variants.rank_multigraph(revisions(spark, data_dir), parse_rounds(rounds, 20))
    return ranks.agg(F.count(F.lit(1)).alias("pages"), F.avg("rank").alias("mean_rank"))


def approx_rank_quantiles(spark: SparkSession, data_dir: str, cutoff=None, rounds=10) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of the
    point-in-time scores (default cutoff 2007-01-01T00:00:00Z), each an
    actual score within 1% of positions of the exact one."""
    ranks = variants.rank_as_of(revisions(spark, data_dir), parse_cutoff(cutoff, utc(2007)),
                                parse_rounds(rounds))
    return approx_quantiles(ranks, "rank", [0.01, 0.25, 0.5, 0.75, 0.99])


def all_variants(revs: DataFrame, rounds: int) -> DataFrame:
    """``(variant, title, rank)`` of the four rules on one revisions table
    (``as_of`` without a cutoff).

    Both snapshots come from one pass over the revisions and are stored. The three
    rules that keep unvoted articles share damping and the update, so they run as one
    loop keyed by rule name; ``voted_only`` runs on its own."""
    checkpoint_root(revs.sparkSession)
    both = both_latest(revs).checkpoint()
    by_id, by_time = (both.select("title", f"{choice}.links") for choice in ("by_id", "by_time"))
    keys = ("variant",)
    graphs = (variants.dedup_graph(by_id).select(F.lit("dedup").alias("variant"), "title", "links")
              .unionByName(variants.as_of_graph(by_time)
                           .select(F.lit("as_of").alias("variant"), "title", "links"))
              .unionByName(variants.multigraph_graph(by_id)
                           .select(F.lit("multigraph").alias("variant"), "title", "links")))
    g = pagerank.prepare_graph(graphs, keys)
    start = g.where((F.col("variant") == F.lit("multigraph")) | F.col("article")).select(
        "variant", "title", F.lit(1.0).alias("rank"))
    kept = pagerank.iterate(g, start, rounds, 0.85, True, keys, prepared=True)
    voted = variants.rank_voted_snapshot(by_id, rounds).select(
        F.lit("voted_only").alias("variant"), "title", "rank")
    return kept.select("variant", "title", "rank").unionByName(voted)


def variant_comparison(spark: SparkSession, data_dir: str, rounds=10) -> DataFrame:
    """The four rules' scores side by side per page (as_of with no cutoff)."""
    long = all_variants(revisions(spark, data_dir), parse_rounds(rounds))
    return compare_runs(long, list(VARIANT_COLUMNS), prefix="pr_", run_col="variant")


def variant_summary(spark: SparkSession, data_dir: str, rounds=10) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles per rule."""
    wide = variant_comparison(spark, data_dir, rounds)
    long = long_form(wide, list(VARIANT_COLUMNS), prefix="pr_", run_col="variant")
    return describe(long, "variant", "rank")


def rank_state_of(ranks: DataFrame, graph: DataFrame) -> DataFrame:
    """Scores beside each page's links and out-degree; pages without links
    in the graph get an empty list and degree 0."""
    joined = ranks.join(graph.select("title", "links"), "title", "left")
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    return joined.select("title", "rank", F.size(links).cast("int").alias("out_degree"),
                         links.alias("links"))


def checkpoint_rank_state(spark: SparkSession, data_dir: str, rounds=10,
                          out_dir: str | None = None, parsed: str | None = None) -> DataFrame:
    """Rank the latest graph (the dedup rule) and save a state that
    :func:`resume_ranking` continues from, as tab-and-pipe lines."""
    n = parse_rounds(rounds)
    out = output_dir(spark, out_dir, "checkpoint_rank_state")
    revs = parse_and_quarantine(spark, data_dir, out, parsed).revisions
    g = pagerank.prepare_graph(variants.dedup_graph(latest_by_id(revs)))
    ranks = pagerank.iterate(g, variants.articles_at(g), n, prepared=True)
    state = rank_state_of(ranks, g)
    write_rank_state(state, f"{out}/state")
    return state


def resume_ranking(spark: SparkSession, data_dir: str, more_rounds=3,
                   out_dir: str | None = None) -> DataFrame:
    """Continue a stopped ranking from the state lines of the ``rank_state``
    table for more rounds; see :func:`continue_ranking`."""
    lines = spark.read.parquet(table_path(data_dir, "rank_state"))
    return continue_ranking(load_rank_state(lines), parse_rounds(more_rounds, 3),
                            output_dir(spark, out_dir, "resume_ranking"))


def resume_from_files(spark: SparkSession, state_path: str, more_rounds=3,
                      out_dir: str | None = None) -> DataFrame:
    """Continue from the state files :func:`checkpoint_rank_state` saved (a
    folder or a glob). Titles may hold tabs there, as links never do."""
    loaded = load_rank_state(read_state_files(spark, state_path), tabs_in_titles=True)
    return continue_ranking(loaded, parse_rounds(more_rounds, 3),
                            output_dir(spark, out_dir, "resume_from_files"))


def rank_across_restart(spark: SparkSession, data_dir: str, first_rounds=7, more_rounds=3,
                        out_dir: str | None = None) -> DataFrame:
    """Rank the latest graph in two runs: the first saves its state and stops,
    the second knows only the saved files. Scores equal those of one long run."""
    out = output_dir(spark, out_dir, "rank_across_restart")
    checkpoint_rank_state(spark, data_dir, first_rounds, f"{out}/first")
    return resume_from_files(spark, latest_version(spark, f"{out}/first/state"), more_rounds,
                             f"{out}/second")


def continue_ranking(loaded: LoadedState, n: int, out: str) -> DataFrame:
    """Run ``n`` more rounds from a loaded state.

    Invalid lines and titles with conflicting lines are written aside. The
    new state goes out in the same format, and the last round's scores as
    ``title score`` lines."""
    loaded.rejected.write.mode("errorifexists").parquet(new_version(f"{out}/rejected"))
    g = pagerank.prepare_graph(loaded.state.select("title", "links"))
    ranks = pagerank.iterate(g, loaded.state.select("title", "rank"), n, prepared=True)
    state = rank_state_of(ranks, g)
    write_rank_state(state, f"{out}/state")
    write_ranks(ranks, f"{out}/ranks")
    return state


def merge_and_settle(records: DataFrame, state_dir: str, tolerance: float = 5e-4) -> DataFrame:
    """Merge new dump records into the snapshot kept in ``state_dir`` and carry
    on from its saved scores until every score is settled.

    ``tolerance`` bounds each score's relative error. A page's score is what
    flows to it when every page gives off ``1 - d``; when no more than
    ``tolerance * (1 - d)`` still waits to be passed on at any page, all that can still
    flow to a page is at most ``tolerance`` times its score. New pages start at 1.0. The
    snapshot and the scores are saved as new versions for the next call."""
    spark, damping = records.sparkSession, 0.85
    fresh = write_parsed(records, new_version(f"{state_dir}/parsed")).revisions
    old = latest_version(spark, f"{state_dir}/snapshot")
    snapshot = latest_by_id(fresh) if old is None else merge_into_snapshot(
        spark.read.parquet(old), fresh)
    snapshot = spark.read.parquet(write_table(snapshot, f"{state_dir}/snapshot"))
    g = pagerank.prepare_graph(variants.dedup_graph(snapshot))
    start = variants.pages_of(g).withColumn("rank", F.lit(1.0))
    saved = latest_version(spark, f"{state_dir}/scores")
    if saved is not None:
        scores = spark.read.parquet(saved).withColumnRenamed("rank", "saved")
        start = start.join(scores.hint("merge"), "title", "left").select(
            "title", F.coalesce("saved", "rank").alias("rank"))
    start = pagerank.stable_checkpoint(start)
    # What the first round changes is what waits.
    first = pagerank.step(start, g, damping).withColumnRenamed("rank", "after")
    waiting = pagerank.stable_checkpoint(start.join(first.hint("merge"), "title").select(
        "title", F.col("rank").alias("score"), (F.col("after") - F.col("rank")).alias("waiting")))
    settled = local_ranks.pass_on(g, waiting, tolerance * (1 - damping), damping=damping)
    ranks = settled.select("title", (F.col("score") + F.col("waiting")).alias("rank"))
    written = write_table(ranks, f"{state_dir}/scores")
    g.unpersist()
    return spark.read.parquet(written)


def refresh_ranking(spark: SparkSession, data_dir: str, boundary: str = "histdump-p000-c001.txt",
                    out_dir: str | None = None) -> DataFrame:
    """Bring a settled ranking of the latest graph up to date with the dump
    files sorting at or after ``boundary``.

    The first run over ``out_dir`` ranks the files before it; later runs find
    that snapshot and its scores there and only add the new files."""
    out = output_dir(spark, out_dir, "refresh_ranking")
    records = dump_records(spark, data_dir)
    if latest_version(spark, f"{out}/scores") is None:
        merge_and_settle(records.where(F.col("dump_file") < F.lit(boundary)), out)
    return merge_and_settle(records.where(F.col("dump_file") >= F.lit(boundary)), out)


def rank_text_dump(spark: SparkSession, dump_path: str, cutoff=None, rounds=10,
                   out_dir: str | None = None) -> DataFrame:
    """Dump text files in, rank file out: the point-in-time ranking (default
    cutoff 2007-01-01T00:00:00Z) of the files at ``dump_path`` (a file, a folder or
    a glob). Malformed records are set aside with their reason."""
    n = parse_rounds(rounds)
    out = output_dir(spark, out_dir, "rank_text_dump")
    parsed = write_parsed(read_dump_text(spark, dump_path), new_version(f"{out}/parsed"))
    ranks = variants.rank_as_of(parsed.revisions, parse_cutoff(cutoff, utc(2007)), n)
    write_ranks(ranks, f"{out}/ranks", order="rank")
    return ranks


def category_ranks(spark: SparkSession, data_dir: str, cutoff=None, rounds=10) -> DataFrame:
    """Point-in-time scores (default cutoff 2007-01-01T00:00:00Z) summed up by
    article category: which topics hold the most score.

    An article counts fully in each category of its chosen revision; should
    records tie for that choice, in the categories of all of them."""
    at = parse_cutoff(cutoff, utc(2007))
    checkpoint_root(spark)
    revs = classify_records(dump_records(spark, data_dir)).select(F.inline(F.when(
        F.col("outcome") == F.lit("ok"), F.array(F.struct(
            "title", "rev_id", "rev_ts", "links",
            record_categories(F.col("record")).alias("categories")))))).checkpoint()
    ranks = variants.rank_as_of(revs.drop("categories"), at, parse_rounds(rounds))
    # Articles without a category need no row, and repeated records give one.
    held = revs.select("title", "rev_id", "rev_ts", "links", F.explode("categories").alias("category"))
    chosen = snapshot_as_of(revs, at)
    members = held.join(chosen, ["title", "rev_id", "rev_ts", "links"], "left_semi").select(
        "title", "category").distinct()
    return members.join(ranks, "title").groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("rank").alias("total_rank"),
        F.max("rank").alias("top_rank"))


# Ranking rules a request may name, exactly as typed.
REQUEST_VARIANTS = ("dedup", "as_of", "voted_only", "multigraph")


def request_problems(requests: DataFrame) -> DataFrame:
    """Adds ``problem``: why a ranking request is rejected, or null.

    Rules: the variant is one of the four names exactly; iterations are
    decimal digits only; an ``as_of`` cutoff is null or a real ISO 8601
    instant with ``Z`` or an offset; a ``multigraph`` damping is null or in
    [0, 1]; a ``multigraph`` initial score is null or finite.
    """
    variant = F.col("variant")
    is_as_of = variant == F.lit("as_of")
    is_multi = variant == F.lit("multigraph")
    damping, initial = F.col("damping"), F.col("initial")
    problem = (
        F.when(~variant.isin(*REQUEST_VARIANTS), F.lit("unknown variant"))
        .when(~F.col("iterations").rlike(r"^[0-9]+$"), F.lit("iterations not decimal digits"))
        .when(is_as_of & F.col("cutoff").isNotNull() & parse_instant(F.col("cutoff")).isNull(),
              F.lit("cutoff not a real ISO 8601 instant"))
        .when(is_multi & damping.isNotNull() & ((damping < 0) | (damping > 1) | F.isnan(damping)),
              F.lit("damping outside [0, 1]"))
        .when(is_multi & initial.isNotNull()
              & (F.isnan(initial) | (F.abs(initial) == F.lit(float("inf")))),
              F.lit("initial not finite")))
    return requests.withColumn("problem", problem)


def run_ranking_requests(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Run every valid ranking request and reject the rest with a reason.

    The request table is a short list of job arguments, so its valid rows
    are read on the driver to launch one ranking each; the rankings run on
    the cluster. Each result is written under ``out_dir/<output_dir>`` as a
    new version; the rejected requests go to ``out_dir/rejected``.
    """
    out = output_dir(spark, out_dir, "run_ranking_requests")
    requests = request_problems(spark.read.parquet(table_path(data_dir, "run_requests")))
    requests.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(
        new_version(f"{out}/rejected"))
    valid = requests.where(F.col("problem").isNull()).select(
        "request_id", "variant", "iterations", "cutoff", "damping", "initial", "output_dir"
    ).orderBy("request_id").collect()
    revs = parse_and_quarantine(spark, data_dir, out).revisions
    start = now_utc()
    ranked: dict[int, DataFrame] = {}
    # Point-in-time requests with the same round count share one loop keyed
    # by cutoff; the other rules run one request at a time.
    as_of: dict[int, list] = {}
    for req in valid:
        if req["variant"] == "as_of":
            as_of.setdefault(int(req["iterations"]), []).append(req)
    for n, reqs in as_of.items():
        cuts = {req["request_id"]: parse_cutoff(req["cutoff"], start) for req in reqs}
        many = variants.rank_as_of_many(revs, sorted(set(cuts.values())), n)
        for rid, cut in cuts.items():
            ranked[rid] = many.where(F.col("cutoff") == F.lit(cut)).select("title", "rank")
    for req in valid:
        if req["variant"] != "as_of":
            ranked[req["request_id"]] = variants.rank_variant(
                revs, req["variant"], int(req["iterations"]), damping=req["damping"],
                initial=req["initial"])
    results = []
    for req in valid:
        ranks = ranked[req["request_id"]]
        write_ranks(ranks, f"{out}/{req['output_dir'].strip('/')}",
                    order="rank" if req["variant"] == "as_of" else None)
        results.append(ranks.select(F.lit(req["request_id"]).cast("bigint").alias("request_id"),
                                    "title", "rank"))
    if not results:
        return spark.createDataFrame([], "request_id bigint, title string, rank double")
    combined = results[0]
    for r in results[1:]:
        combined = combined.unionByName(r)
    return combined


def check_run_against_file(spark: SparkSession, data_dir: str, run: str = "mr_r10",
                           rounds=10) -> DataFrame:
    """Fresh dedup-rule scores beside a recorded run's (its greatest score
    per title), with ``match`` when within single-precision tolerance."""
    computed = variants.rank_dedup(revisions(spark, data_dir), parse_rounds(rounds))
    lines = spark.read.parquet(table_path(data_dir, "rank_results"))
    recorded = (load_rank_results(lines).scores.where(F.col("run") == F.lit(run))
                .groupBy("title").agg(F.max("rank").alias("recorded")))
    joined = computed.withColumnRenamed("rank", "computed").join(recorded, "title", "full_outer")
    c, r = F.col("computed"), F.col("recorded")
    status = (F.when(r.isNull(), F.lit("only_computed"))
              .when(c.isNull(), F.lit("only_recorded"))
              .when(F.abs(c - r) <= F.lit(1e-5) * F.greatest(F.lit(1.0), F.abs(r)), F.lit("match"))
              .otherwise(F.lit("differs")))
    return joined.select("title", "computed", "recorded", status.alias("status"))


# Reference SQL (DuckDB, over the input tables as views of the same names).
# Scores differ from Spark's only by floating-point summation order, so these
# are compared within a tolerance.


def ranking_sql(graph_sql: str, rounds: int, damping: float = 0.85, keep_articles: bool = True,
                start: str = "articles", initial: float = 1.0) -> str:
    """The recurrence as one CTE per round over a ``(title, links)`` graph.

    ``start`` is ``articles`` (graph rows at ``initial``) or ``pages``
    (articles and link targets at ``initial``)."""
    d = float(damping)
    if start == "articles":
        seed = f"SELECT title, CAST({float(initial)!r} AS DOUBLE) AS rank FROM graph"
    else:
        seed = (f"SELECT title, CAST({float(initial)!r} AS DOUBLE) AS rank FROM "
                "(SELECT title FROM graph UNION SELECT unnest(links) FROM graph)")
    ctes = [f"graph AS MATERIALIZED ({graph_sql})", f"r0 AS ({seed})"]
    for i in range(1, rounds + 1):
        sums = (f"SELECT dst AS title, sum(share) AS s FROM ("
                f"SELECT unnest(g.links) AS dst, r.rank / len(g.links) AS share "
                f"FROM graph g JOIN r{i - 1} r ON g.title = r.title WHERE len(g.links) > 0) "
                f"GROUP BY dst")
        if keep_articles:
            body = (f"SELECT coalesce(g.title, v.title) AS title, "
                    f"{1.0 - d!r} + {d!r} * coalesce(v.s, 0.0) AS rank "
                    f"FROM (SELECT title FROM graph) g FULL OUTER JOIN ({sums}) v ON g.title = v.title")
        else:
            body = f"SELECT title, {1.0 - d!r} + {d!r} * s AS rank FROM ({sums})"
        ctes.append(f"r{i} AS MATERIALIZED ({body})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT title, rank FROM r{rounds}"


DEDUP_GRAPH_SQL = f"SELECT title, list_distinct(links) AS links FROM ({LATEST_SNAPSHOT_SQL})"
VOTED_ONLY_GRAPH_SQL = f"SELECT title, links FROM ({LATEST_SNAPSHOT_SQL})"
MULTIGRAPH_GRAPH_SQL = (
    "SELECT title, list_filter(flatten(list_transform(links, lambda x: string_split(x, '|'))), "
    f"lambda x: x <> '') AS links FROM ({LATEST_SNAPSHOT_SQL})")


def as_of_graph_sql(cutoff: str) -> str:
    """Cleaned point-in-time graph at ``YYYY-MM-DD HH:MM:SS`` UTC."""
    return (f"SELECT title, list_distinct(list_filter(links, lambda x: x <> title)) AS links "
            f"FROM ({snapshot_as_of_sql(cutoff)})")


RANK_LATEST_DEDUP_SQL = ranking_sql(DEDUP_GRAPH_SQL, 10)
RANK_VOTED_ONLY_SQL = ranking_sql(VOTED_ONLY_GRAPH_SQL, 10, keep_articles=False)
RANK_MULTIGRAPH_SQL = ranking_sql(MULTIGRAPH_GRAPH_SQL, 20, start="pages")
RANK_AS_OF_2007_SQL = ranking_sql(as_of_graph_sql("2007-01-01 00:00:00"), 10)
MEAN_RANK_SQL = f"SELECT count(*) AS pages, avg(rank) AS mean_rank FROM ({RANK_MULTIGRAPH_SQL})"
TOP_RANKED_AS_OF_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS INT) AS position, title, rank "
    f"FROM ({ranking_sql(as_of_graph_sql('2006-01-01 00:00:00'), 10)}) ORDER BY position LIMIT 100")
