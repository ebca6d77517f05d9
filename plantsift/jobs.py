"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``site_records.parquet``, ``group_catalog.parquet`` ...) and returns the job's
result as a DataFrame.  Parameters keep the defaults documented on each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantsift.operators import catalog as cat
from plantsift.operators import clustering as clus
from plantsift.operators import deliveries as dlv
from plantsift.operators import matching as match
from plantsift.operators import profiles as prof
from plantsift.operators import prompts as prm
from plantsift.operators import records as rec
from plantsift.operators import replies as rep
from plantsift.operators import sessions as sess
from plantsift.operators import trees
from plantsift.functions.sizing import computed_once, fresh_dir
from plantsift.plans import assessments, profile_build
from plantsift.sources import csv_io
from plantsift.sources import workbooks as wb
from plantsift.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_records")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_catalog")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-group shares after the member join and carry-forward fill.

    The result has one row per group; it is computed once because most jobs use it
    twice (a size check before broadcasting, then the join itself).
    """
    return computed_once(prof.build_profiles(_records(spark, data_dir), _catalog(spark, data_dir)))


# -- catalogue ---------------------------------------------------------------


def explode_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue member."""
    return cat.explode_members(_catalog(spark, data_dir))


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members listed under more than one group."""
    return cat.duplicate_members(_catalog(spark, data_dir))


def catalog_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue rendered as prompt text, and the list of group names."""
    return cat.catalog_context(_catalog(spark, data_dir))


# -- records -----------------------------------------------------------------


def equipment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw equipment name of every record."""
    return rec.equipment_names(_records(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first n records in file and row order."""
    return rec.preview_records(_records(spark, data_dir), n)


def encode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criteria coded as 1, 0 or null."""
    return rec.encode_answers(_records(spark, data_dir))


def validate_answers(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rejects table, written: every invalid criterion value.  With ``strict``, any reject fails the run."""
    return rec.write_rejects(_records(spark, data_dir), fresh_dir(spark, "rejects"), strict)


def attach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records joined to catalogue groups by exact name."""
    return rec.attach_groups(_records(spark, data_dir), _catalog(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined records with every null filled from the row above."""
    return rec.forward_fill(rec.join_members(_records(spark, data_dir), _catalog(spark, data_dir)))


# -- profiles ----------------------------------------------------------------


def group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-group shares over records whose name is a member, no filling."""
    return prof.group_profiles(_records(spark, data_dir), _catalog(spark, data_dir))


def name_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name shares."""
    return prof.name_profiles(_records(spark, data_dir))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names matching no member, with record counts."""
    return prof.unmatched_names(_records(spark, data_dir), _catalog(spark, data_dir))


def majority_gate(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Which groups send their assessments to the questionnaire."""
    return prof.majority_gate(profiles(spark, data_dir), threshold)


def profile_lookup(spark: SparkSession, data_dir: str, group: str = "Fluid Transfer") -> DataFrame:
    """One group's profile by exact name."""
    return prof.profile_lookup(profiles(spark, data_dir), group)


# -- matching ----------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessment_requests")


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_aliases")


def classify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best catalogue group per distinct requested name, with a 0..100 score."""
    return match.classify_names(_requests(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir))


def classify_names_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """classify_names by a similarity join, for catalogues too large to compare with every name."""
    return match.classify_names_blocked(
        _requests(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir)
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: group, score and the group's shares, or an error."""
    return match.score_requests(
        _requests(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir), profiles(spark, data_dir)
    )


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial assessment state per request."""
    return match.request_intake(_requests(spark, data_dir))


def gate_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions or verdict route per scored request."""
    return match.gate_routing(score_requests(spark, data_dir))


def assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row per request: done, asking or error."""
    return match.assess_requests(score_requests(spark, data_dir))


def unknown_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names without a group, for catalogue upkeep."""
    return match.unknown_request_names(
        _requests(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir)
    )


# -- question trees and sessions ----------------------------------------------


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_edges")


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_questions")


def _turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_turns")


def next_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next question and text after each question and answer, per tree."""
    return trees.next_question(_edges(spark, data_dir), _questions(spark, data_dir))


def tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of every question tree."""
    return trees.tree_check(_edges(spark, data_dir), _questions(spark, data_dir))


def _max_seq(turns: DataFrame) -> int:
    top = turns.agg(F.max("seq")).first()[0]
    return int(top or 0)


def _history(
    spark: SparkSession, data_dir: str, tree_id: str = "default", lenient: bool = False
) -> tuple[DataFrame, DataFrame, trees.TreeStates]:
    turns = _turns(spark, data_dir)
    prof_df = profiles(spark, data_dir)
    facts = sess.name_facts(turns, _catalog(spark, data_dir), _aliases(spark, data_dir), prof_df)
    states = trees.tree_states(_edges(spark, data_dir), tree_id)
    history = sess.replay_history(turns, facts, states, _max_seq(turns), lenient)
    return history, prof_df, states


def replay_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of every chat session on the default tree."""
    return sess.final_states(_history(spark, data_dir)[0])


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """State after every turn, with the error it caused."""
    return sess.state_history(_history(spark, data_dir)[0])


def recover_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns that failed and restarted their session."""
    return sess.recover_sessions(_history(spark, data_dir)[0])


def questionnaire_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose questionnaire reached its end."""
    return sess.questionnaire_done(replay_sessions(spark, data_dir))


def verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criterion 8b of every finished session."""
    return sess.verdicts(replay_sessions(spark, data_dir))


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per finished session."""
    history, prof_df, _ = _history(spark, data_dir)
    return sess.final_report(sess.final_states(history), prof_df)


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as it stands at every read turn."""
    history, prof_df, _ = _history(spark, data_dir)
    return sess.report_snapshot(history, prof_df)


def lenient_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final states with any answer other than exactly 'yes' read as 'no'."""
    return sess.final_states(_history(spark, data_dir, lenient=True)[0])


def custom_tree(spark: SparkSession, data_dir: str, tree_id: str = "early_exit") -> DataFrame:
    """Final states on another tree, refused unless the tree is sound."""
    trees.assert_sound(_edges(spark, data_dir), _questions(spark, data_dir), tree_id)
    return sess.final_states(_history(spark, data_dir, tree_id=tree_id)[0])


def reset_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessments of every session, split at resets and errors."""
    return sess.reset_sessions(_history(spark, data_dir)[0])


def last_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last answer consumed per assessment."""
    return sess.last_answer(_history(spark, data_dir)[0])


def turn_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-session turn counter after every turn."""
    history = _history(spark, data_dir)[0]
    return sess.turn_counter(history, _max_seq(_turns(spark, data_dir)))


def reply_text(spark: SparkSession, data_dir: str, tree_id: str = "default") -> DataFrame:
    """The system's reply to every message turn."""
    history, _, states = _history(spark, data_dir, tree_id=tree_id)
    texts = trees.question_texts(_questions(spark, data_dir), tree_id)
    return sess.replies(history, states, texts).select("session_id", "seq", "reply", "prefixed")


def session_transcript(spark: SparkSession, data_dir: str, tree_id: str = "default") -> DataFrame:
    """Chat transcript of every assessment."""
    history, _, states = _history(spark, data_dir, tree_id=tree_id)
    texts = trees.question_texts(_questions(spark, data_dir), tree_id)
    return sess.session_transcript(sess.replies(history, states, texts))


def assess_sessions(spark: SparkSession, data_dir: str, tree_id: str = "default") -> DataFrame:
    """One final report per completed assessment of every session."""
    history, prof_df, _ = _history(spark, data_dir, tree_id=tree_id)
    return sess.assessments(history, prof_df)


def direct_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """8b from a yes/no flag sent with the name, without the tree."""
    return sess.direct_verdict(
        _turns(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir), profiles(spark, data_dir)
    )


# -- model replies -------------------------------------------------------------


def parse_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated matching replies with an error column."""
    return rep.parse_match_replies(read_table(spark, data_dir, "match_replies"))


def parse_group_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouping replies flattened to one row per proposed group."""
    return rep.parse_group_replies(read_table(spark, data_dir, "group_replies"))


def model_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's group from its last valid recorded model reply."""
    return rep.model_matches(
        parse_match_replies(spark, data_dir), _requests(spark, data_dir), _catalog(spark, data_dir)
    )


def catalog_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue assembled from the last valid grouping reply per block."""
    return rep.catalog_from_replies(parse_group_replies(spark, data_dir))


def assess_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row per request, with groups, profiles and matches taken from recorded model replies."""
    proposed = computed_once(catalog_from_replies(spark, data_dir).select("group_name", "members"))
    matches = rep.model_matches(parse_match_replies(spark, data_dir), _requests(spark, data_dir), proposed)
    shares = computed_once(prof.build_profiles(_records(spark, data_dir), proposed))
    return match.assess_matches(_requests(spark, data_dir), matches, shares)


def compare_matchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the spelling rule and the recorded model replies choose other groups, and other routes."""
    return match.compare_matchers(
        _requests(spark, data_dir), model_matches(spark, data_dir), classify_names(spark, data_dir), majority_gate(spark, data_dir)
    )


def update_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with every recorded name that it lacks placed in an old or a new group, written as CSV."""
    updated = clus.update_catalog(_records(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir))
    csv_io.catalog_csv_sink(updated, fresh_dir(spark, "updated-catalog"))
    return updated


def reply_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded names that the catalogue from the grouping replies leaves out, invents or repeats."""
    return rep.catalog_problems(_records(spark, data_dir), catalog_from_replies(spark, data_dir))


# -- workbooks and exports -------------------------------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def workbook_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files of the delivery folder that the loader reads."""
    return wb.workbook_discovery(_files(spark, data_dir))


def excel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first sheet of every discovered workbook."""
    return wb.excel_scan(_files(spark, data_dir), fresh_dir(spark, "workbook-scan"))


def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned site records stacked with freshly decoded workbook rows."""
    decoded = excel_scan(spark, data_dir)
    return rec.union_sites(_records(spark, data_dir), decoded).select(*wb.SCAN_COLUMNS)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records table holding the latest readable version of every workbook."""
    return wb.ingest_latest(_files(spark, data_dir), fresh_dir(spark, "workbook-scan"))


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every delivered file is read, and what is wrong with its header, names and answers."""
    return dlv.check_deliveries(_files(spark, data_dir), _catalog(spark, data_dir), fresh_dir(spark, "delivery-check"))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that a site added, withdrew or altered when it delivered a workbook again."""
    return dlv.record_changes(_files(spark, data_dir), fresh_dir(spark, "delivery-changes"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group's shares and gate on every delivery day, and what the day changed."""
    return dlv.profile_history(_files(spark, data_dir), _catalog(spark, data_dir), fresh_dir(spark, "profile-history"))


def recheck_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose gate stood differently when they were made than it does now."""
    path = fresh_dir(spark, "profile-history")
    profile_history(spark, data_dir).write.parquet(path)
    return dlv.recheck_requests(_requests(spark, data_dir), classify_names(spark, data_dir), spark.read.parquet(path))


def records_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records written as CSV and read back."""
    enriched = prof.enriched_records(_records(spark, data_dir), _catalog(spark, data_dir))
    return csv_io.records_csv_sink(enriched, fresh_dir(spark, "records-csv"))


def catalog_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue written as CSV with list-literal member cells, read back."""
    return csv_io.catalog_csv_sink(_catalog(spark, data_dir), fresh_dir(spark, "catalog-csv"))


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue CSV written by catalog_csv_sink, parsed back into lists."""
    path = fresh_dir(spark, "catalog-csv")
    csv_io.catalog_csv_sink(_catalog(spark, data_dir), path)
    return csv_io.catalog_csv_scan(spark, path)


def profile_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles written as one ordered CSV file, read back in file order."""
    return csv_io.profile_csv_sink(profiles(spark, data_dir), fresh_dir(spark, "profiles-csv"))


def profile_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles CSV loaded with its explicit schema."""
    path = fresh_dir(spark, "profiles-csv")
    csv_io.profile_csv_sink(profiles(spark, data_dir), path)
    return csv_io.profile_csv_scan(spark, path)


def build_profiles_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full profile build writing every export; returns the profiles."""
    return profile_build.run_profile_build(
        _records(spark, data_dir), _catalog(spark, data_dir), fresh_dir(spark, "profile-build")
    )


def build_profiles_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile build from the raw delivery folder."""
    return profile_build.run_profile_build_from_workbooks(
        _files(spark, data_dir), _catalog(spark, data_dir), fresh_dir(spark, "workbook-build")
    )


def build_profiles_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-group shares assigning unmatched names by fuzzy matching, no filling."""
    out = fresh_dir(spark, "classify-build")
    result = prof.profiles_by_matching(_records(spark, data_dir), _catalog(spark, data_dir), _aliases(spark, data_dir))
    result["rejects"].write.parquet(f"{out}/rejects")
    result["profiles"].write.parquet(f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles")


def assess_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every request as exported, with display labels."""
    return csv_io.display_report(assessments.run_request_reports(spark, data_dir, fresh_dir(spark, "request-reports")))


def session_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every finished assessment as exported, with display labels."""
    return csv_io.display_report(assessments.run_session_reports(spark, data_dir, fresh_dir(spark, "session-reports")))


# -- clustering ------------------------------------------------------------------


def similar_name_pairs(spark: SparkSession, data_dir: str, threshold: int = 71) -> DataFrame:
    """Pairs of distinct normalised names similar enough to be spelling variants."""
    return clus.similar_pairs(clus.name_keys(_records(spark, data_dir)), threshold)


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of spelling variants and aliases among recorded names."""
    return clus.cluster_names(_records(spark, data_dir), _aliases(spark, data_dir))


def label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalogue built from the records alone: one named group per cluster."""
    records, aliases = _records(spark, data_dir), _aliases(spark, data_dir)
    return clus.label_groups(records, aliases, clus.cluster_names(records, aliases))


# -- prompts -------------------------------------------------------------------


def name_list(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Distinct recorded names cut into numbered blocks for grouping prompts."""
    return prm.name_list(_records(spark, data_dir), size)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouping prompts per name block and matching prompts per requested name."""
    return prm.build_prompts(_records(spark, data_dir), _catalog(spark, data_dir), _requests(spark, data_dir))
