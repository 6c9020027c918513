"""Query functions of (spark, base_dir).

Each reads the input tables under ``base_dir`` (Parquet datasets named after the table)
and returns the job's result. Jobs that build a layer also replace its catalog table
(``bronze_notifications``, ``silver_notifications``, ...); files and tables lie under the session's
workspace folder (see ``civiclake.session.workspace``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import citycodes, corrections, dataset_tables, datasets, delays, geo, indicators, lake, landing, layers, matcher, models, names, notifications, population, portal, publish, quality, replay, revisions, store
from civiclake.operators.materialize import materialize
from civiclake.session import fresh_workspace, workspace
from civiclake.sources import landed_csv
from civiclake.sources.files import write_files
from civiclake.sources.tables import read_table, replace_table
from civiclake.streaming import bronze as s_bronze
from civiclake.streaming import counts as s_counts
from civiclake.streaming import silver as s_silver


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _inputs(base: str, *names_: str) -> list[str]:
    return [f"{base}/{n}.parquet" for n in names_]


def _matches(spark: SparkSession, base: str) -> DataFrame:
    """The city match table, materialized once per state of its inputs."""
    return store.materialized(
        spark, "city_matches", _inputs(base, "notices", "city_population"),
        lambda: names.match_city_names(_t(spark, base, "notices"), _t(spark, base, "city_population")),
    )


def _annotated(spark: SparkSession, base: str) -> DataFrame:
    """Every notification row with its silver outcome, told while the rows are read: only the city matches are stored."""
    return notifications.annotated_notices(_t(spark, base, "notices"), _t(spark, base, "city_population"), _matches(spark, base))


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return notifications.silver_from_annotated(_annotated(spark, base))


def _gold(spark: SparkSession, base: str) -> DataFrame:
    return notifications.gold_from_silver(_silver(spark, base))


def _rates(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rate_per_100k_by_city_year(_silver(spark, base))


def _coords(spark: SparkSession, base: str) -> DataFrame:
    return geo.build_municipality_coordinates(_t(spark, base, "municipality_lists"), _t(spark, base, "station_replies"))


def _store_paths(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "raw_files").select("path")


# --- notifications: cleaning, silver, gold and rejects ---------------------------------

def clean_notifications(spark: SparkSession, base: str) -> DataFrame:
    return notifications.clean_notifications(_t(spark, base, "notices"))


def resolve_city_codes(spark: SparkSession, base: str) -> DataFrame:
    return citycodes.resolve_city_codes(_t(spark, base, "notices"), _t(spark, base, "city_population"))


def build_silver_notifications(spark: SparkSession, base: str) -> DataFrame:
    return replace_table(_silver(spark, base), "silver_notifications")


def build_gold_notifications(spark: SparkSession, base: str) -> DataFrame:
    return replace_table(_gold(spark, base), "gold_notifications")


def build_corrected_gold(spark: SparkSession, base: str) -> DataFrame:
    """Replaces the table of corrected gold notifications, beside gold."""
    gold = corrections.corrected_gold(_t(spark, base, "notices"), _matches(spark, base), _t(spark, base, "city_population"))
    return replace_table(gold, "corrected_gold_notifications")


def estimate_unreported_notifications(spark: SparkSession, base: str) -> DataFrame:
    return delays.estimate_unreported(_t(spark, base, "notices"))


def quarantine_rejected_notifications(spark: SparkSession, base: str) -> DataFrame:
    rejected = notifications.rejected_from_annotated(_annotated(spark, base), _t(spark, base, "notices").columns)
    return replace_table(rejected, "silver_quarantine")


def remove_republished_notifications(spark: SparkSession, base: str) -> DataFrame:
    return replace_table(corrections.without_republished(_t(spark, base, "notices")), "unrepeated_notifications")


def assign_home_state_cities(spark: SparkSession, base: str) -> DataFrame:
    home = corrections.home_state_cities(_matches(spark, base), _t(spark, base, "city_population"))
    return corrections.with_home_state_cities(_silver(spark, base), home)


# --- publishing -------------------------------------------------------------------------

def publish_notification_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each run writes its pages to a new folder and then names it as the current one."""
    root = workspace(spark, "pages")
    pages = materialize(publish.numbered_pages(_gold(spark, base)))
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    publish.write_pages(pages, f"{root}/{run}")
    landing.write_pointer(spark, root, {"run": run, "pages": f"{root}/{run}"})
    return pages


def release_anonymous_notifications(spark: SparkSession, base: str) -> DataFrame:
    """The release replaces the last one only after its groups were checked; a report counts the rows of each level."""
    levels = materialize(publish.release_levels(_gold(spark, base)))
    release = publish.check_release(materialize(publish.anonymous_release(levels)))
    replace_table(publish.release_report(levels), "release_report")
    return replace_table(release, "released_notifications")


def notification_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return notifications.validation_from_annotated(_annotated(spark, base))


def attach_city_population(spark: SparkSession, base: str) -> DataFrame:
    return notifications.attach_from_annotated(_annotated(spark, base))


# --- data quality -----------------------------------------------------------------------

def parse_notification_dates(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_notification_dates(_t(spark, base, "notices"))


def parse_ages(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_ages(_t(spark, base, "notices"))


def duplicate_notification_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_notification_rows(_t(spark, base, "notices"))


def file_overlap_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.file_overlap_report(_t(spark, base, "notices"))


def late_notification_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_notification_report(_t(spark, base, "notices"))


def approx_distinct_records(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_distinct_records(_t(spark, base, "notices"))


def approx_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_age_quantiles(_silver(spark, base))


# --- population dimension -------------------------------------------------------------

def population_dimension(spark: SparkSession, base: str) -> DataFrame:
    return population.population_dimension(_t(spark, base, "city_population"))


def population_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    return population.population_coverage_report(_t(spark, base, "city_population"))


def impute_missing_population(spark: SparkSession, base: str) -> DataFrame:
    return population.impute_missing_population(_t(spark, base, "city_population"))


def ambiguous_population_names(spark: SparkSession, base: str) -> DataFrame:
    return population.ambiguous_population_names(_t(spark, base, "city_population"))


# --- city names -----------------------------------------------------------------------

def normalize_city_names(spark: SparkSession, base: str) -> DataFrame:
    return names.normalize_city_names(_t(spark, base, "notices"), _t(spark, base, "city_population"))


def match_city_names(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base)


def similar_name_pairs(spark: SparkSession, base: str) -> DataFrame:
    return names.similar_name_pairs(_t(spark, base, "notices"), _t(spark, base, "city_population"))


def approx_similar_name_pairs(spark: SparkSession, base: str) -> DataFrame:
    return names.similar_name_pairs(_t(spark, base, "notices"), _t(spark, base, "city_population"), exact=False)


def unmatched_city_spellings(spark: SparkSession, base: str) -> DataFrame:
    return names.unmatched_city_spellings(_t(spark, base, "notices"), _matches(spark, base))


def city_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    return names.city_spelling_variants(_t(spark, base, "notices"), _matches(spark, base))


def name_variant_clusters(spark: SparkSession, base: str) -> DataFrame:
    return names.name_variant_clusters(_t(spark, base, "notices"), _t(spark, base, "city_population"))


# --- indicators -----------------------------------------------------------------------

def rate_per_100k_by_city_year(spark: SparkSession, base: str) -> DataFrame:
    return _rates(spark, base)


def counts_by_age_band_year(spark: SparkSession, base: str) -> DataFrame:
    return indicators.counts_by_age_band_year(_gold(spark, base))


def violence_type_by_year(spark: SparkSession, base: str) -> DataFrame:
    return indicators.violence_type_by_year(_silver(spark, base))


def repeat_share_by_city(spark: SparkSession, base: str) -> DataFrame:
    return indicators.repeat_share_by_city(_gold(spark, base))


def top_cities_by_rate(spark: SparkSession, base: str) -> DataFrame:
    return indicators.top_cities_by_rate(_rates(spark, base))


def yoy_change_by_city(spark: SparkSession, base: str) -> DataFrame:
    return indicators.yoy_change_by_city(_rates(spark, base))


def rolling_three_year_rate(spark: SparkSession, base: str) -> DataFrame:
    return indicators.rolling_three_year_rate(_rates(spark, base))


def monthly_counts_by_city(spark: SparkSession, base: str) -> DataFrame:
    return indicators.monthly_counts_by_city(_silver(spark, base))


def place_by_race_group(spark: SparkSession, base: str) -> DataFrame:
    return indicators.place_by_race_group(_gold(spark, base))


def notifications_rollup(spark: SparkSession, base: str) -> DataFrame:
    return indicators.notifications_rollup(_gold(spark, base))


def age_band_pivot_by_city(spark: SparkSession, base: str) -> DataFrame:
    return indicators.age_band_pivot_by_city(_gold(spark, base))


def forecast_next_year_counts(spark: SparkSession, base: str) -> DataFrame:
    return indicators.forecast_next_year_counts(_rates(spark, base))


def monthly_count_outliers(spark: SparkSession, base: str) -> DataFrame:
    return indicators.monthly_count_outliers(indicators.monthly_counts_by_city(_silver(spark, base)))


# --- geography ------------------------------------------------------------------------

def build_municipality_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """The stored table stays as it is when the state's list can't be read."""
    if not geo.has_municipality_list(_t(spark, base, "municipality_lists")):
        return _coords(spark, base)
    replace_table(coordinate_rejects(spark, base), "coordinate_rejects")
    return replace_table(_coords(spark, base), "municipality_coordinates")


def notifications_with_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return geo.notifications_with_coordinates(_silver(spark, base), _coords(spark, base))


def grid_density_map(spark: SparkSession, base: str) -> DataFrame:
    return geo.grid_density_map(geo.notifications_with_coordinates(_silver(spark, base), _coords(spark, base)))


def rates_by_microregion(spark: SparkSession, base: str) -> DataFrame:
    members = geo.microregion_members(_t(spark, base, "municipality_lists"))
    return indicators.rates_by_microregion(members, impute_missing_population(spark, base), assign_home_state_cities(spark, base))


def nearest_municipalities(spark: SparkSession, base: str) -> DataFrame:
    return geo.nearest_municipalities(_coords(spark, base))


# --- portal feed ----------------------------------------------------------------------

def explode_manifest_resources(spark: SparkSession, base: str) -> DataFrame:
    return portal.explode_manifest_resources(_t(spark, base, "portal_manifests"))


def current_manifest_resources(spark: SparkSession, base: str) -> DataFrame:
    return portal.current_manifest_resources(_t(spark, base, "portal_manifests"))


def detect_resource_changes(spark: SparkSession, base: str) -> DataFrame:
    cur = portal.current_manifest_resources(_t(spark, base, "portal_manifests"))
    return portal.detect_resource_changes(cur, _t(spark, base, "landing_state"), _store_paths(spark, base))


def _receipts(spark: SparkSession, base: str) -> DataFrame:
    cur = portal.current_manifest_resources(_t(spark, base, "portal_manifests"))
    return portal.land_changed_resources(
        cur, _t(spark, base, "landing_state"), _store_paths(spark, base), _t(spark, base, "resource_fetches")
    )


def upsert_landing_state(spark: SparkSession, base: str) -> DataFrame:
    new_state = materialize(portal.upsert_landing_state(_t(spark, base, "landing_state"), _receipts(spark, base)))
    replace_table(new_state.select(*landing.STATE_COLUMNS), "landing_state")
    return new_state


def landing_file_names(spark: SparkSession, base: str) -> DataFrame:
    return portal.landing_file_names(_t(spark, base, "portal_manifests"))


def split_fetch_replies(spark: SparkSession, base: str) -> DataFrame:
    return portal.split_fetch_replies(_t(spark, base, "resource_fetches"))


def gunzip_payloads(spark: SparkSession, base: str) -> DataFrame:
    return portal.gunzip_payloads(_t(spark, base, "resource_fetches"))


def latest_stamp_per_url(spark: SparkSession, base: str) -> DataFrame:
    return portal.latest_stamp_per_url(_t(spark, base, "portal_manifests"))


def withdrawn_resources(spark: SparkSession, base: str) -> DataFrame:
    return portal.withdrawn_resources(_t(spark, base, "portal_manifests"), _t(spark, base, "landing_state"), _store_paths(spark, base))


def landing_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return portal.landing_name_collisions(_t(spark, base, "portal_manifests"))


def dataset_freshness_report(spark: SparkSession, base: str) -> DataFrame:
    return portal.dataset_freshness_report(_t(spark, base, "portal_manifests"), _t(spark, base, "landing_state"), _store_paths(spark, base))


def fetch_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    return portal.fetch_failure_summary(_t(spark, base, "portal_manifests"), _t(spark, base, "resource_fetches"))


def manifest_change_log(spark: SparkSession, base: str) -> DataFrame:
    return portal.manifest_change_log(_t(spark, base, "portal_manifests"))


# --- landed files and bronze ------------------------------------------------------------

def load_bronze_notifications(spark: SparkSession, base: str) -> DataFrame:
    return lake.load_bronze(_t(spark, base, "raw_files"))[0]


def repair_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes every repaired file to a landing folder, under its own path."""
    written = write_files(datasets.repaired_files(_t(spark, base, "raw_files")), workspace(spark, "repaired"))
    return written.select("path", "was_gzip", "encoding", "changed", "size_bytes", "content_md5")


def infer_landed_schemas(spark: SparkSession, base: str) -> DataFrame:
    return datasets.infer_schemas(materialize(datasets.repaired_files(_t(spark, base, "raw_files"))))


def load_dataset_tables(spark: SparkSession, base: str) -> DataFrame:
    return dataset_tables.load_dataset_tables(datasets.repaired_files(_t(spark, base, "raw_files")))


def build_contracts_table(spark: SparkSession, base: str) -> DataFrame:
    return lake.load_contracts(materialize(datasets.contract_lines(datasets.repaired_files(_t(spark, base, "raw_files")))))


def contract_spending_by_agency(spark: SparkSession, base: str) -> DataFrame:
    return datasets.spending_by_agency(build_contracts_table(spark, base))


def raw_header_report(spark: SparkSession, base: str) -> DataFrame:
    return landed_csv.raw_header_report(_t(spark, base, "raw_files"))


# --- jobs with side effects (write under the session workspace) -------------------------

def land_changed_resources(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_workspace(spark, "landing")
    return landing.run_landing(
        spark, root, _t(spark, base, "portal_manifests"), _t(spark, base, "resource_fetches"),
        _t(spark, base, "raw_files"), _t(spark, base, "landing_state"),
    )


def report_file_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Compares the files that a landing run replaces with what they were; the table `revised_lines` gets every line that differs."""
    root, before = fresh_workspace(spark, "revisions"), _t(spark, base, "raw_files")
    receipts = landing.run_landing(spark, root, _t(spark, base, "portal_manifests"), _t(spark, base, "resource_fetches"), before, _t(spark, base, "landing_state"))
    versions = revisions.replaced_versions(before, landing.published_store(spark, root), receipts)
    old, new = (materialize(datasets.repaired_files(files)) for files in versions)
    readable = [files.where("encoding is not null") for files in (old, new)]
    lines = materialize(revisions.revised_lines(*(a.join(b, "path", "left_semi") for a, b in (readable, readable[::-1]))))
    replace_table(revisions.changed_lines(lines), "revised_lines")
    return revisions.file_revisions(old, new, lines)


def start_new_lake(spark: SparkSession, base: str) -> DataFrame:
    """Starts in a new folder, as if no run had been before."""
    return lake.start_lake(spark, fresh_workspace(spark, "lake"), _t(spark, base, "portal_manifests"), _t(spark, base, "resource_fetches"))


def refresh_notification_layers(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_workspace(spark, "refresh")
    return layers.refresh_layers(
        spark, root, _t(spark, base, "portal_manifests"), _t(spark, base, "resource_fetches"),
        _t(spark, base, "raw_files"), _t(spark, base, "landing_state"), _t(spark, base, "city_population"),
    )


def export_reload_coordinates(spark: SparkSession, base: str) -> DataFrame:
    path = fresh_workspace(spark, "exports", "coordinates_csv")
    geo.export_coordinates_csv(_coords(spark, base), path)
    return geo.read_coordinates_csv(spark, path)


# --- streaming jobs (read the table files as arriving files) ---------------------------

def _stream_source(spark: SparkSession, base: str, name: str) -> tuple[str, object]:
    """A glob matching the table's Parquet file(s), so the file stream source sees them arrive."""
    path = f"{base}/{name}.parque[t]"
    return path, spark.read.parquet(f"{base}/{name}.parquet").schema


def stream_bronze_notifications(spark: SparkSession, base: str) -> DataFrame:
    src, schema = _stream_source(spark, base, "raw_files")
    out = fresh_workspace(spark, "stream_bronze")
    return s_bronze.stream_bronze(spark, src, schema, f"{out}/table", f"{out}/checkpoint")


def stream_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    src, schema = _stream_source(spark, base, "notices")
    out = fresh_workspace(spark, "stream_counts")
    return s_counts.stream_monthly_counts(spark, src, schema, f"{out}/table", f"{out}/checkpoint")


def watermarked_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    src, schema = _stream_source(spark, base, "notices")
    out = fresh_workspace(spark, "stream_watermarked")
    return s_counts.stream_watermarked_counts(spark, src, schema, f"{out}/table", f"{out}/checkpoint")


def stream_silver_upsert(spark: SparkSession, base: str) -> DataFrame:
    src, schema = _stream_source(spark, base, "notices")
    out = fresh_workspace(spark, "stream_silver")
    return s_silver.stream_silver(spark, src, schema, _t(spark, base, "city_population"), out)


# --- learned models -------------------------------------------------------------------

def predict_repeat_violence(spark: SparkSession, base: str) -> DataFrame:
    return models.predict_repeat_violence(spark, _gold(spark, base), fresh_workspace(spark, "models", "repeat_violence"))


def cluster_municipalities(spark: SparkSession, base: str) -> DataFrame:
    silver = _silver(spark, base)
    with_coords = geo.notifications_with_coordinates(silver, _coords(spark, base))
    return models.cluster_municipalities(with_coords, models.latest_population_by_code(silver))


# --- audit views of rejects -------------------------------------------------------------

def coordinate_rejects(spark: SparkSession, base: str) -> DataFrame:
    return geo.coordinate_rejects(_t(spark, base, "municipality_lists"), _t(spark, base, "station_replies"))


def bronze_quarantined_files(spark: SparkSession, base: str) -> DataFrame:
    return landed_csv.parse_notification_files(_t(spark, base, "raw_files"))[1]


def replay_landing_runs(spark: SparkSession, base: str) -> DataFrame:
    return replay.replay_landing_runs(
        _t(spark, base, "portal_manifests"), _t(spark, base, "landing_state"), _store_paths(spark, base),
        _t(spark, base, "resource_fetches"),
    )


def learned_city_matcher(spark: SparkSession, base: str) -> DataFrame:
    choices = names.population_choices(_t(spark, base, "city_population"))
    return matcher.learned_city_matcher(spark, _matches(spark, base), choices, fresh_workspace(spark, "models", "city_matcher"))
