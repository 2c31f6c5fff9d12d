"""Runnable jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the site's tables
(``flow_log``, ``fw_lines``, ``watch_requests``, ``saved_searches``, each stored as
``<name>.parquet``) and returns its result as a DataFrame. Jobs that keep results
(tables, exports) write them under a fresh run folder below the session's shared
output folder (see ``flowsight.session``) and return what they read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.addresses import HOME_NETWORKS
from flowsight.operators import drilldown, explore, filters, ordering, ranking, reports
from flowsight.operators import addresses, anomaly, incidents, intrusion, listings, scans
from flowsight.operators import profile as profiles
from flowsight.plans.dashboard import dashboard_boards, store_profile
from flowsight.schema import EXPLORER_COLUMNS, FLOW_COLUMNS, FLOW_SCHEMA
from flowsight.session import ensure_utc, new_run_dir, spread
from flowsight.sources import export, upkeep
from flowsight.sources.lines import parse_lines, rejected_lines as rejected
from flowsight.sources.store import read_flows, read_log_table, read_table, write_log_table

# Dashboard filter used by the filtered rankings: permits 10 to 500, TCP permitted, registered ports.
DASHBOARD_FILTER = {"permit_range": (10, 500), "protocols": ["TCP"], "port_class": "registered"}


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_flows(spark, folder)


def _profile(spark: SparkSession, folder: str, **options) -> DataFrame:
    return profiles.source_profile(_flows(spark, folder), **options)


# --- source profile and dashboard -------------------------------------------------


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source profile of ten counts over the whole flow log, stored as a table."""
    return store_profile(spark, _flows(spark, folder), f"{new_run_dir(spark, 'source_profile')}/profile")


def source_profile_text_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source profile with destination port classes compared as text."""
    return _profile(spark, folder, port_order="text")


def source_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source profile with distinct port counts estimated by HyperLogLog sketches."""
    return _profile(spark, folder, approx=True)


def traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Flows, permits and denies summed over all profiled sources."""
    return profiles.traffic_totals(_profile(spark, folder))


def max_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Largest per-source permit count."""
    return profiles.max_permits(_profile(spark, folder))


def filter_source_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with 10 to 500 permits, a permitted TCP flow and a flow to a registered port."""
    return filters.filter_profiles(_profile(spark, folder), **DASHBOARD_FILTER)


def filter_profiles_by_port_count(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose number of distinct destination ports lies in the registered bounds."""
    return filters.filter_profile_ports(_profile(spark, folder), "registered", by="distinct_count")


def sources_in_home_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of sources inside the home networks, ranked by permits."""
    kept = filters.sources_in_networks(_profile(spark, folder), HOME_NETWORKS)
    return ordering.number_rows(kept, [F.col("permits").desc(), F.col("src_ip").asc()], name="rank").withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_sources_by_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Five busiest sources."""
    return ranking.top_sources_by_flows(_profile(spark, folder))


def top_sources_by_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Five sources with most permitted flows."""
    return ranking.top_sources_by_permits(_profile(spark, folder))


def top_sources_by_denies(spark: SparkSession, folder: str) -> DataFrame:
    """Five most denied sources."""
    return ranking.top_sources_by_denies(_profile(spark, folder))


def top_sources_by_well_known(spark: SparkSession, folder: str) -> DataFrame:
    """Ten sources with most flows to well-known ports."""
    return ranking.top_sources_by_well_known(_profile(spark, folder))


def top_well_known_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Well-known flows and permits of the ten top well-known sources, without addresses."""
    return ranking.top_well_known_permits(_profile(spark, folder))


def top_home_network_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ten home-network sources with most permits."""
    return ranking.top_network_sources(_profile(spark, folder), HOME_NETWORKS, 10)


def top_sources_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Five most denied sources among the dashboard-filtered profiles."""
    kept = filters.filter_profiles(_profile(spark, folder), **DASHBOARD_FILTER)
    return ranking.top_rows(kept, "denies", 5, columns=["src_ip", "denies", "flows", "permits"])


def filtered_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sources kept by the dashboard filter and their summed flows, permits and denies."""
    kept = filters.filter_profiles(_profile(spark, folder), **DASHBOARD_FILTER)
    return kept.agg(
        F.count(F.lit(1)).alias("sources"),
        F.coalesce(F.sum("flows"), F.lit(0)).cast("bigint").alias("total_flows"),
        F.coalesce(F.sum("permits"), F.lit(0)).cast("bigint").alias("total_permits"),
        F.coalesce(F.sum("denies"), F.lit(0)).cast("bigint").alias("total_denies"),
    )


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard entry point: stored profile, default filters, totals and every ranking."""
    stored = store_profile(spark, _flows(spark, folder), f"{new_run_dir(spark, 'dashboard_overview')}/profile")
    return dashboard_boards(stored)


# --- drill-down ----------------------------------------------------------------------


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_requests")


def source_drilldown_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: its source's flows, permits, denies and distinct rules."""
    return drilldown.drilldown_summary(_flows(spark, folder), _requests(spark, folder))


def source_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: every flow of its source, oldest first, with positions."""
    return drilldown.source_flows(_flows(spark, folder), _requests(spark, folder))


def source_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: daily permits and denies of its source inside its window."""
    return drilldown.daily_activity(_flows(spark, folder), _requests(spark, folder))


def source_protocol_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: flows per protocol of its source."""
    return drilldown.protocol_mix(_flows(spark, folder), _requests(spark, folder))


def source_top_dst_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: the five commonest destination ports of its source."""
    return drilldown.top_ports(_flows(spark, folder), _requests(spark, folder), "dst_port", 5)


def source_top_src_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: the five commonest source ports of its source."""
    return drilldown.top_ports(_flows(spark, folder), _requests(spark, folder), "src_port", 5)


def source_port_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: flows to well-known, registered and dynamic ports inside its window."""
    return drilldown.port_class_mix(_flows(spark, folder), _requests(spark, folder))


def dashboard_source_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down entry point: totals and windows per request, daily series and gzipped window exports written."""
    requests = _requests(spark, folder)
    run = new_run_dir(spark, "dashboard_source_drilldown")
    # The log is scanned once; every part reads the requested sources' flows.
    drilldown.requested_flows(_flows(spark, folder), requests).write.parquet(f"{run}/flows")
    flows = spark.read.schema(FLOW_SCHEMA).parquet(f"{run}/flows")
    drilldown.daily_activity(flows, requests).write.parquet(f"{run}/daily")
    in_window = drilldown.window_flows(flows, requests)
    export.export_csv(in_window, f"{run}/csv", partition_by=["request_id"], compression="gzip")
    export.export_json(in_window, f"{run}/json", partition_by=["request_id"], compression="gzip")
    return drilldown.drilldown_overview(flows, requests)


# --- explorer -------------------------------------------------------------------------


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_searches")


def explore_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved search's matches in time order, cut at its row cap."""
    return explore.explore_search(_flows(spark, folder), _searches(spark, folder))


def cascading_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved search's option lists after only the earlier filters."""
    return explore.cascading_facets(_flows(spark, folder), _searches(spark, folder))


def search_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per saved search and the 50-row pages they fill."""
    return explore.search_match_counts(_flows(spark, folder), _searches(spark, folder))


def page_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (20 rows per page) of every saved search's matches."""
    return explore.page_search_results(_flows(spark, folder), _searches(spark, folder), page=2, size=20)


def explorer_search_export(spark: SparkSession, folder: str) -> DataFrame:
    """Explorer entry point: run every search, export its capped rows as gzipped CSV and JSON, write facets, count."""
    flows = _flows(spark, folder)
    searches = _searches(spark, folder)
    run = new_run_dir(spark, "explorer_search_export")
    matches = explore.search_matches(flows, searches).select(
        "search_id", "row_cap", "log_id", "ts", "src_ip", "dst_ip", "protocol", "src_port", "dst_port", "rule_id", "action"
    )
    # The numbering writes the sorted matches once; the exports and counts read them.
    numbered = ordering.number_rows(matches, explore.match_order(), partition_by=["search_id"])
    returned = numbered.where(F.col("row_cap").isNull() | (F.col("position") <= F.col("row_cap"))).drop("row_cap")
    export.export_csv(returned, f"{run}/csv", partition_by=["search_id"], compression="gzip")
    export.export_json(returned, f"{run}/json", partition_by=["search_id"], compression="gzip")
    explore.cascading_facets(flows, searches).write.parquet(f"{run}/facets")
    return explore.explorer_summary(numbered, searches)


def sort_flows(spark: SparkSession, folder: str) -> DataFrame:
    """All flows by source address (nulls first), newest first, with positions."""
    logs = _flows(spark, folder)
    order = ordering.then_by_content(
        [F.col("src_ip").asc_nulls_first(), F.col("ts").desc_nulls_last(), F.col("log_id").asc()], FLOW_COLUMNS[3:]
    )
    return ordering.number_rows(logs, order)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Option lists: distinct protocols, actions, inbound interfaces and source addresses."""
    return listings.distinct_values(_flows(spark, folder))


def sorted_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source and destination ports in numeric order with positions."""
    return listings.sorted_ports(_flows(spark, folder))


def sorted_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source and destination addresses in address order with positions."""
    return listings.sorted_addresses(_flows(spark, folder))


# --- raw lines, store and exports ------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_table(spark, folder, "fw_lines"), "file_name", "line_no")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that fail to parse, with file, line number and reason."""
    return rejected(_lines(spark, folder))


def parse_lines_strict_cr(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines parsed under the rule that each must end in a carriage return."""
    parsed = parse_lines(_lines(spark, folder), require_cr=True).where(F.col("reason").isNull())
    return parsed.select("file_name", "line_no", *FLOW_COLUMNS[1:])


def scan_earliest_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10,000 flows by event time (null times last), then ``log_id``."""
    logs = _flows(spark, folder)
    order = ordering.then_by_content([F.col("ts").asc_nulls_last(), F.col("log_id").asc()], FLOW_COLUMNS[2:])
    return ordering.first_rows(logs, order, 10_000, ordering.time_step())


def export_flows_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every flow as CSV with a header and read the files back as text."""
    path = f"{new_run_dir(spark, 'export_flows_csv')}/csv"
    export.export_csv(_flows(spark, folder), path)
    return export.read_csv_export(spark, path, FLOW_COLUMNS)


def export_flows_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write every flow as JSON Lines with epoch-millisecond times and read them back."""
    path = f"{new_run_dir(spark, 'export_flows_json')}/json"
    export.export_json(_flows(spark, folder), path)
    schema = (
        "log_id bigint, ts_ms bigint, src_ip string, dst_ip string, protocol string, src_port int, "
        "dst_port int, rule_id int, action string, in_interface string, out_interface string, log_date string"
    )
    return export.read_json_export(spark, path, schema)


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last UTC day with a flow and the days between, both counted."""
    return listings.time_bounds(_flows(spark, folder))


def write_flow_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the flows to a day-partitioned table and count rows per day read back."""
    path = f"{new_run_dir(spark, 'write_flow_table')}/flows"
    write_log_table(_flows(spark, folder), path)
    return read_log_table(spark, path).groupBy("log_date").agg(F.count(F.lit(1)).alias("flows"))


# --- traffic reports -----------------------------------------------------------------


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Five commonest destination addresses."""
    return reports.top_destinations(_flows(spark, folder))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Five commonest source addresses."""
    return reports.top_talkers(_flows(spark, folder))


def top_permitted_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Five commonest destination ports among permitted flows."""
    return reports.top_permitted_ports(_flows(spark, folder))


def top_denied_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Five commonest destination ports among denied flows."""
    return reports.top_denied_ports(_flows(spark, folder))


def top_admin_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Five sources with most permitted flows to administration ports."""
    return reports.top_admin_sources(_flows(spark, folder))


def top_admin_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Five destinations with most flows to administration ports."""
    return reports.top_admin_targets(_flows(spark, folder))


def protocol_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per protocol: all, denied and permitted."""
    return reports.protocol_distribution(_flows(spark, folder))


def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine traffic reports in one long table."""
    return reports.traffic_report(_flows(spark, folder))


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per firewall rule: flows, permits, denies and distinct sources."""
    return reports.rule_usage(_flows(spark, folder))


def daily_top_denied_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the five most denied sources."""
    return reports.daily_top_denied(_flows(spark, folder))


def interface_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per inbound interface and UTC day: flows, permits and denies."""
    return reports.interface_daily_traffic(_flows(spark, folder))


def source_hourly_denies(spark: SparkSession, folder: str) -> DataFrame:
    """Denied flows per source and UTC hour."""
    return reports.hourly_denies(_flows(spark, folder))


def new_sources_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sources on the UTC day they were first seen, with that day's flows and denies."""
    return reports.new_sources_per_day(_flows(spark, folder))


def flows_on_interface(spark: SparkSession, folder: str) -> DataFrame:
    """Flows that entered on interface eth1."""
    return filters.filter_interface(_flows(spark, folder), "eth1")


def flows_in_port_class(spark: SparkSession, folder: str) -> DataFrame:
    """Flows to well-known destination ports (0 to 1023)."""
    return filters.filter_port_class(_flows(spark, folder), "well_known")


# --- anomaly detection -----------------------------------------------------------------


def source_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten profile measures of every source as doubles."""
    return anomaly.source_features(_profile(spark, folder))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten measures of every source as z-scores."""
    return anomaly.scale_features(anomaly.source_features(_profile(spark, folder)))


def cluster_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Two k-means clusters of the scaled profiles (k = 2, seed 42)."""
    run = new_run_dir(spark, "cluster_sources")
    stored = store_profile(spark, _flows(spark, folder), f"{run}/profile")
    return anomaly.cluster_sources(anomaly.scale_features(anomaly.source_features(stored)))


def detect_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly entry point: profile, scale, cluster, label; labelled profile, summary and shares written."""
    run = new_run_dir(spark, "detect_attackers")
    stored = store_profile(spark, _flows(spark, folder), f"{run}/profile")
    clusters = anomaly.cluster_sources(anomaly.scale_features(anomaly.source_features(stored)))
    labelled = anomaly.label_clusters(stored.join(clusters, "src_ip", "inner"))
    labelled.write.parquet(f"{run}/labelled")
    labelled = spark.read.parquet(f"{run}/labelled")
    anomaly.cluster_summary(labelled).write.parquet(f"{run}/summary")
    anomaly.cluster_shares(labelled).write.parquet(f"{run}/shares")
    return labelled.select(*stored.columns, "cluster", "label")


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """k-means quality for k from 2 to 10 on the scaled profiles."""
    run = new_run_dir(spark, "cluster_count_sweep")
    stored = store_profile(spark, _flows(spark, folder), f"{run}/profile")
    return anomaly.cluster_count_sweep(anomaly.scale_features(anomaly.source_features(stored)))


def source_destination_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Destination addresses and ports that each source touched per UTC day."""
    return scans.source_destination_fanout(_flows(spark, folder))


def suspected_scanners(spark: SparkSession, folder: str) -> DataFrame:
    """Sources that behave like scanners, stored as a table and read back."""
    path = new_run_dir(spark, "suspected_scanners")
    scans.suspected_scanners(_flows(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def interface_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved search's matches that entered on interface eth1."""
    flows = filters.filter_interface(_flows(spark, folder), "eth1")
    columns = ("search_id", "log_id", *EXPLORER_COLUMNS, "in_interface")
    return explore.search_matches(flows, _searches(spark, folder)).select(*columns)


# --- incidents and upkeep ---------------------------------------------------------


def attack_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every source's denied flows as episodes with more than 30 quiet minutes between them."""
    return incidents.attack_episodes(_flows(spark, folder))


def denied_then_permitted(spark: SparkSession, folder: str) -> DataFrame:
    """Sources that were first denied on a service and later let through to it."""
    return incidents.denied_then_permitted(_flows(spark, folder))


def rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of firewall rules that decided differently on the same kind of connection."""
    return incidents.rule_conflicts(_flows(spark, folder))


def exposed_services(spark: SparkSession, folder: str) -> DataFrame:
    """Services inside the home networks that sources from outside reached."""
    return incidents.exposed_services(_flows(spark, folder))


def denial_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a source was denied far more often than in its week before."""
    return incidents.denial_surges(_flows(spark, folder))


def find_beacons(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that return at regular intervals, as malware calling home does."""
    return incidents.find_beacons(_flows(spark, folder))


def peak_attack_hours(spark: SparkSession, folder: str) -> DataFrame:
    """For each destination the hour in which most different sources were denied on it."""
    return incidents.peak_attack_hours(_flows(spark, folder))


def trace_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that an intruder could have reached from each watched source, directly or through other hosts, and when."""
    watched = read_table(spark, folder, "watch_requests")
    return intrusion.trace_spread(_flows(spark, folder), watched, new_run_dir(spark, "spread"))


def build_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest networks that cover every outside attacker and no other source, also written as a text list."""
    return addresses.write_blocklist(_flows(spark, folder), new_run_dir(spark, "blocklist"))


def pseudonymise_flow_store(spark: SparkSession, folder: str) -> DataFrame:
    """The flow log with pseudonyms for addresses, written as a store to share; returns the key table.

    The secret comes from ``spark.flowsight.pseudonym.secret``. Without one, every run makes its own
    and no later run can repeat its pseudonyms.
    """
    secret = spark.conf.get("spark.flowsight.pseudonym.secret", None) or secrets.token_hex(32)
    return addresses.write_shared_log(_flows(spark, folder), new_run_dir(spark, "shared_log"), secret)


def audit_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, rejected lines and period of every raw log file, and the file that it repeats."""
    ensure_utc(spark)
    return upkeep.audit_log_files(spread(read_table(spark, folder, "fw_lines"), "file_name", "line_no"))


def deduplicate_flow_store(spark: SparkSession, folder: str) -> DataFrame:
    """The flow log without rows stored again, written as a day-partitioned store."""
    return upkeep.write_clean_store(spark, _flows(spark, folder), new_run_dir(spark, "clean_store"))
