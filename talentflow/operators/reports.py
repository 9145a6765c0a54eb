"""Skill-demand reports over the marts.

Reports aggregate ``Marts.mentions`` (one row per posting skill, carrying the
posting's salary, company and location) or ``Marts.postings`` directly, so a
skill report needs no fact-to-bridge join. Skill attributes (key, display
name, category) are expressions of the normalised name. Top-k outputs end
every ordering with a unique name or key, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import initcap_words
from talentflow.functions.isotime import utc_date
from talentflow.operators.marts import Marts


def _round_dec(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` and type as DECIMAL."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def _pct(part: Column, whole: Column, scale: int, precision: int) -> Column:
    """100 × part ÷ whole, exact decimal arithmetic, NULL when whole is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return _round_dec(ratio, scale, precision)


def _skill_cols(marts: Marts, name: str = "skill_name") -> list[Column]:
    n = F.col(name)
    return [initcap_words(n).alias("skill_display_name"),
            marts.taxonomy.category_of(n, "other").alias("skill_category")]


def _total_postings(marts: Marts) -> DataFrame:
    return marts.fct_postings.agg(F.count(F.lit(1)).alias("all_postings"))


def skill_posting_counts(marts: Marts) -> DataFrame:
    """Distinct postings per mentioned skill.

    Repeats go inside each posting's own list, so only counts are shuffled.
    """
    names = F.array_distinct(F.transform("skills", lambda e: e["skill_name"]))
    return (marts.skill_lists.select(F.explode(names).alias("skill_name"))
            .groupBy("skill_name").agg(F.count(F.lit(1)).alias("total_postings")))


def top_skills(marts: Marts, limit: int = 15) -> DataFrame:
    """Skills in the most postings, with their share of all postings (2 dp)."""
    counts = skill_posting_counts(marts).crossJoin(F.broadcast(_total_postings(marts)))
    return (counts.select(*_skill_cols(marts), "total_postings",
                          _pct(F.col("total_postings"), F.col("all_postings"), 2, 10).alias("market_penetration_pct"))
            .orderBy(F.desc("total_postings"), "skill_display_name", "skill_category")
            .limit(limit))


def category_demand(marts: Marts, decimals: int = 2) -> DataFrame:
    """Per category: distinct skills, mentions, mean midpoint per mention
    (``decimals`` places, 2 by default; 0 for a console summary)."""
    m = marts.mentions.select(marts.taxonomy.category_of(F.col("skill_name"), "other").alias("skill_category"),
                              "skill_name", "salary_midpoint")
    return (m.groupBy("skill_category")
            .agg(F.count_distinct("skill_name").alias("unique_skills_tracked"),
                 F.count(F.lit(1)).alias("total_skill_mentions"),
                 _round_dec(F.avg("salary_midpoint"), decimals, 18).alias("avg_category_salary")))


def category_metrics(marts: Marts) -> DataFrame:
    """Per category in dim_skill: skills, mentions, mean midpoint (0 dp, 0 if none)."""
    skills = marts.dim_skill.groupBy("skill_category").agg(F.count(F.lit(1)).alias("skills_count"))
    m = (marts.mentions
         .select(marts.taxonomy.category_of(F.col("skill_name"), "other").alias("skill_category"), "salary_midpoint")
         .groupBy("skill_category")
         .agg(F.count(F.lit(1)).alias("total_mentions"), F.avg("salary_midpoint").alias("avg_mid")))
    return (skills.join(m, "skill_category", "left")
            .select("skill_category", "skills_count",
                    F.coalesce("total_mentions", F.lit(0)).cast("bigint").alias("total_mentions"),
                    F.coalesce(_round_dec(F.col("avg_mid"), 0, 16), F.lit(0).cast("decimal(16,0)")).alias("avg_salary")))


def skill_pair_counts(marts: Marts) -> DataFrame:
    """Mention pairs per unordered skill pair, oriented by the smaller skill key.

    Each posting contributes count(a) × count(b) for every two distinct skills
    a, b it mentions, computed inside the row from its skill list, so repeated
    mentions never expand into all mention pairs and nothing is shuffled
    before the final pair aggregation. Only distinct skills of one posting are
    paired: at most s(s-1)/2 rows for s distinct skills.
    """
    lists = (marts.skill_lists
             .withColumn("d", F.array_sort(F.array_distinct("skills")))
             .filter(F.size("d") >= 2))
    pairs = lists.select(F.explode(F.expr("""
        flatten(transform(sequence(0, size(d) - 2), i ->
            transform(sequence(i + 1, size(d) - 1), j ->
                named_struct('sk_a', d[i].skill_sk, 'name_a', d[i].skill_name,
                             'sk_b', d[j].skill_sk, 'name_b', d[j].skill_name,
                             'w', size(filter(skills, x -> x.skill_sk = d[i].skill_sk))
                                  * size(filter(skills, x -> x.skill_sk = d[j].skill_sk))))))""")).alias("p"))
    return (pairs.groupBy("p.sk_a", "p.name_a", "p.sk_b", "p.name_b")
            .agg(F.sum("p.w").alias("pair_count")))


def skill_cooccurrence(marts: Marts, min_count: int = 2, limit: int = 15) -> DataFrame:
    pairs = skill_pair_counts(marts).filter(F.col("pair_count") >= min_count)
    return (pairs.select(initcap_words(F.col("name_a")).alias("primary_skill"),
                         initcap_words(F.col("name_b")).alias("co_occurring_skill"),
                         F.col("pair_count").cast("bigint").alias("co_occurrence_count"))
            .orderBy(F.desc("co_occurrence_count"), "primary_skill", "co_occurring_skill")
            .limit(limit))


def skill_pairs_with_categories(marts: Marts, limit: int = 15) -> DataFrame:
    cat = marts.taxonomy.category_of
    pairs = skill_pair_counts(marts)
    return (pairs.select(initcap_words(F.col("name_a")).alias("skill_a"),
                         cat(F.col("name_a"), "other").alias("category_a"),
                         initcap_words(F.col("name_b")).alias("skill_b"),
                         cat(F.col("name_b"), "other").alias("category_b"),
                         F.col("pair_count").cast("bigint").alias("pair_count"))
            .orderBy(F.desc("pair_count"), "skill_a", "skill_b")
            .limit(limit))


def salary_by_skill(marts: Marts, limit: int = 15) -> DataFrame:
    """Salary figures over mentions whose posting has a midpoint (0 dp)."""
    m = marts.mentions.filter(F.col("salary_midpoint").isNotNull())
    agg = (m.groupBy("skill_name")
           .agg(F.count(F.lit(1)).alias("postings_with_salary"),
                F.min("salary_min").alias("lo"), F.avg("salary_midpoint").alias("mid"),
                F.max("salary_max").alias("hi")))
    return (agg.select(*_skill_cols(marts), "postings_with_salary",
                       _round_dec(F.col("lo"), 0, 14).alias("min_salary_disclosed"),
                       _round_dec(F.col("mid"), 0, 16).alias("avg_midpoint_salary"),
                       _round_dec(F.col("hi"), 0, 14).alias("max_salary_disclosed"))
            .orderBy(F.desc("avg_midpoint_salary"), "skill_display_name", "skill_category")
            .limit(limit))


def _company_board(marts: Marts, limit: int, k: int) -> DataFrame:
    """The ``limit`` companies with most postings, their mean midpoint and
    their ``k`` most mentioned skills (ties by display name)."""
    board = (marts.postings.filter(F.col("company_sk").isNotNull())
             .groupBy("company_sk", "company_name")
             .agg(F.count(F.lit(1)).alias("active_postings"), F.avg("salary_midpoint").alias("avg_mid"))
             .orderBy(F.desc("active_postings"), "company_name", "company_sk")
             .limit(limit))
    # Skill stacks only for the selected companies: at most ``limit`` keys.
    chosen = F.broadcast(board.select("company_sk"))
    counts = (marts.mentions.join(chosen, "company_sk", "left_semi")
              .groupBy("company_sk", "skill_name").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("display", initcap_words(F.col("skill_name"))))
    ranked = counts.groupBy("company_sk").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), "display"))), 1, k).alias("top"))
    stacks = ranked.select("company_sk", F.array_join(F.col("top.display"), ", ").alias("stack"))
    return board.join(stacks, "company_sk", "left").withColumn("stack", F.coalesce("stack", F.lit("")))


def top_hiring_companies(marts: Marts, limit: int = 10, k: int = 5) -> DataFrame:
    b = _company_board(marts, limit, k)
    return (b.select("company_name", "active_postings",
                     _round_dec(F.col("avg_mid"), 0, 16).alias("avg_company_salary"),
                     F.col("stack").alias("top_demanded_skills"))
            .orderBy(F.desc("active_postings"), "company_name"))


def company_leaderboard(marts: Marts, limit: int = 15, k: int = 4) -> DataFrame:
    b = _company_board(marts, limit, k)
    return (b.select("company_sk", "company_name", "active_postings",
                     F.coalesce(_round_dec(F.col("avg_mid"), 0, 16), F.lit(0).cast("decimal(16,0)")).alias("avg_salary"),
                     F.col("stack").alias("top_skills"))
            .orderBy(F.desc("active_postings"), "company_name"))


def company_search(board: DataFrame, q: str = "") -> DataFrame:
    """Leaderboard rows whose name or stack contains ``q`` (case-insensitive)."""
    needle = (q or "").strip().lower()
    if not needle:
        return board
    hit = F.lower("company_name").contains(F.lit(needle)) | F.lower("top_skills").contains(F.lit(needle))
    return board.filter(hit)


def geographic_demand(marts: Marts, limit: int = 10,
                      keys: tuple[str, ...] = ("city", "state", "country")) -> DataFrame:
    """Postings and mean midpoint per normalised place ('unknown' kept), by
    (city, state, country) or any subset such as (city, country)."""
    return (marts.postings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_postings"), F.avg("salary_midpoint").alias("mid"))
            .select(*keys, "total_postings", _round_dec(F.col("mid"), 0, 16).alias("avg_salary"))
            .orderBy(F.desc("total_postings"), *keys)
            .limit(limit))


def hiring_hubs(marts: Marts, limit: int = 10) -> DataFrame:
    """Cities by postings, 'unknown' city left out; initcap city, upper country."""
    agg = (marts.postings.filter(F.col("city") != F.lit("unknown"))
           .groupBy("city", "country")
           .agg(F.count(F.lit(1)).alias("posting_count"), F.avg("salary_midpoint").alias("mid"))
           .orderBy(F.desc("posting_count"), "city", "country")
           .limit(limit))
    return agg.select(initcap_words(F.col("city")).alias("city"), F.upper("country").alias("country"),
                      "posting_count",
                      F.coalesce(_round_dec(F.col("mid"), 0, 16), F.lit(0).cast("decimal(16,0)")).alias("avg_salary"))


def overview_kpis(marts: Marts, as_of: Column | None = None) -> DataFrame:
    """Headline numbers in one row; hours since the newest posting load."""
    as_of = as_of if as_of is not None else F.current_timestamp()
    fct = marts.fct_postings.agg(F.count(F.lit(1)).alias("total_postings"),
                                 F.avg("salary_midpoint").alias("mid"), F.max("loaded_at").alias("last"))
    companies = marts.dim_company.agg(F.count(F.lit(1)).alias("total_companies"))
    skills = marts.dim_skill.agg(F.count(F.lit(1)).alias("tracked_skills"))
    mentions = marts.fct_posting_skills.agg(F.count(F.lit(1)).alias("total_skill_mentions"))
    hours = (F.unix_micros(as_of.cast("timestamp")) - F.unix_micros("last")) / F.lit(3.6e9)
    rounded = F.coalesce(F.round(hours, 1), F.lit(0.0))
    return (fct.crossJoin(companies).crossJoin(skills).crossJoin(mentions)
            .select("total_postings", "total_companies", "tracked_skills", "total_skill_mentions",
                    F.coalesce(_round_dec(F.col("mid"), 0, 16), F.lit(0).cast("decimal(16,0)")).alias("avg_salary"),
                    rounded.cast("double").alias("hours_since_last_load"),
                    (rounded <= F.lit(24.0)).alias("sla_healthy")))


def skill_explorer(marts: Marts, category: str | None = None, search: str | None = None) -> DataFrame:
    """Every dim_skill row with demand, penetration and salary figures."""
    counts = skill_posting_counts(marts)
    sal = (marts.mentions.filter(F.col("salary_midpoint").isNotNull())
           .groupBy("skill_name")
           .agg(F.avg("salary_midpoint").alias("mid"), F.min("salary_min").alias("lo"), F.max("salary_max").alias("hi")))
    zero = lambda p: F.lit(0).cast(f"decimal({p},0)")
    df = (marts.dim_skill.join(counts, "skill_name", "left").join(sal, "skill_name", "left")
          .crossJoin(F.broadcast(_total_postings(marts))))
    if category is not None and category.lower() != "all":
        df = df.filter(F.col("skill_category") == F.lit(category.lower()))
    if search is not None:
        df = df.filter(F.col("skill_display_name").ilike(f"%{search}%"))
    return df.select(
        "skill_sk", "skill_display_name", "skill_category",
        F.coalesce("total_postings", F.lit(0)).cast("bigint").alias("posting_count"),
        _pct(F.coalesce("total_postings", F.lit(0)), F.col("all_postings"), 2, 10).alias("market_penetration_pct"),
        F.coalesce(_round_dec(F.col("mid"), 0, 16), zero(16)).alias("avg_midpoint_salary"),
        F.coalesce(_round_dec(F.col("lo"), 0, 14), zero(14)).alias("min_disclosed_salary"),
        F.coalesce(_round_dec(F.col("hi"), 0, 14), zero(14)).alias("max_disclosed_salary"))


# Sort modes of the refined skill list: (column, descending) pairs, each ending
# with the display name.
SORT_MODES = {
    "demand-desc": (("posting_count", True), ("skill_display_name", False)),
    "demand-asc": (("posting_count", False), ("skill_display_name", False)),
    "salary-desc": (("avg_midpoint_salary", True), ("skill_display_name", False)),
    "name-asc": (("skill_display_name", False),),
}


def skill_ranking_refined(explorer: DataFrame, category: str = "ALL", search: str = "",
                          sort: str = "demand-desc") -> DataFrame:
    """Filter and rank the unfiltered skill list; demand relative to the leader.

    The skill list has one row per distinct skill name, so the ranking window
    runs over a dimension-sized frame.
    """
    if sort not in SORT_MODES:
        raise ValueError(f"sort must be one of {sorted(SORT_MODES)}")
    leader = explorer.agg(F.greatest(F.max("posting_count"), F.lit(1)).alias("leader"))
    df = explorer.crossJoin(F.broadcast(leader))
    if category and category.lower() != "all":
        df = df.filter(F.lower("skill_category") == F.lit(category.lower()))
    needle = (search or "").strip().lower()
    if needle:
        df = df.filter(F.lower("skill_display_name").contains(F.lit(needle))
                       | F.lower("skill_category").contains(F.lit(needle)))
    order = [F.desc(c) if d else F.asc(c) for c, d in SORT_MODES[sort]] + [F.asc("skill_sk")]
    pct = F.round(F.col("posting_count").cast("decimal(20,0)") * 100 / F.col("leader"), 0).cast("int")
    return (df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "skill_sk", "skill_display_name", "skill_category", "posting_count",
                    "avg_midpoint_salary", pct.alias("pct_of_leader")))


def pair_search(pairs: DataFrame, q: str = "") -> DataFrame:
    """Top pairs whose skill names contain ``q``; count relative to the top pair."""
    top = pairs.agg(F.greatest(F.max("pair_count"), F.lit(1)).alias("top"))
    df = pairs.crossJoin(F.broadcast(top))
    needle = (q or "").strip().lower()
    if needle:
        df = df.filter(F.lower("skill_a").contains(F.lit(needle)) | F.lower("skill_b").contains(F.lit(needle)))
    pct = F.round(F.col("pair_count").cast("decimal(20,0)") * 100 / F.col("top"), 0).cast("int")
    return df.select("skill_a", "category_a", "skill_b", "category_b", "pair_count", pct.alias("pct_of_top"))


#: Title families, the first that starts a word of the title counts.
TITLE_FAMILIES = ("platform", "scientist", "analyst", "engineer")


def title_family(title: Column) -> Column:
    """The family of a job title: the first of TITLE_FAMILIES that starts a word, else 'other'."""
    found = [F.when(F.lower(title).rlike(rf"(?<![\p{{L}}\p{{N}}]){family}"), family) for family in TITLE_FAMILIES]
    return F.coalesce(*found, F.lit("other"))


def title_family_demand(marts: Marts, top: int = 5) -> DataFrame:
    """Postings per title family, their share, and the skills that most of them mention."""
    families = marts.fct_postings.select("posting_sk", title_family(F.col("title")).alias("title_family"))
    totals = families.groupBy("title_family").agg(F.count(F.lit(1)).alias("postings"))
    named = marts.skill_lists.select("posting_sk", F.explode(F.array_distinct("skills.skill_name")).alias("skill_name"))
    counts = named.join(families, "posting_sk").groupBy("title_family", "skill_name").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct((-F.col("n")).alias("n"), "skill_name")
    best = counts.groupBy("title_family").agg(F.slice(F.sort_array(F.collect_list(order)), 1, top)["skill_name"].alias("top_skills"))
    every = totals.agg(F.sum("postings").alias("every"))
    return (totals.join(best, "title_family", "left").crossJoin(F.broadcast(every))
            .select("title_family", "postings", (F.col("postings") * 100.0 / F.col("every")).alias("share_pct"),
                    F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills")))


def employer_skill_drift(marts: Marts) -> DataFrame:
    """Skills that an employer mentions in only one half of its postings by time.

    Places in time are ranked within each day and added up over the days, so
    an employer with many postings is not ranked in one task.
    """
    postings = (marts.fct_postings.filter(F.col("company_sk").isNotNull() & F.col("posted_at").isNotNull())
                .select("posting_sk", "company_sk", "source_id", "posted_at", utc_date(F.col("posted_at")).alias("day")))
    days = postings.groupBy("company_sk", "day").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("company_sk")
    before = F.sum("n").over(own.orderBy("day")) - F.col("n")
    days = days.select("company_sk", "day", before.alias("before"), F.floor(F.sum("n").over(own) / 2).alias("half"))
    rank = F.row_number().over(Window.partitionBy("company_sk", "day").orderBy("posted_at", "source_id"))
    halves = (postings.withColumn("rank", rank).join(days, ["company_sk", "day"]).filter("half > 0")
              .select("posting_sk", "company_sk", (F.col("before") + F.col("rank") > F.col("half")).alias("later")))
    named = marts.skill_lists.select("posting_sk", F.explode(F.array_distinct("skills.skill_name")).alias("skill_name"))
    drift = (named.join(halves, "posting_sk").groupBy("company_sk", "skill_name")
             .agg(F.count(F.lit(1)).alias("postings"), F.count_if("later").alias("late"))
             .filter((F.col("late") == 0) | (F.col("late") == F.col("postings"))))
    return (drift.join(marts.dim_company.select("company_sk", "company_name"), "company_sk")
            .select("company_sk", "company_name", "skill_name", F.when(F.col("late") == 0, "dropped").otherwise("gained").alias("change"), "postings"))
