"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``{folder}/{table}.parquet``) and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import arrivals, congestion, scenario
from .sources.tables import TABLE_SCHEMAS, ZONE_COLUMNS, read_table, require_columns


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table; a missing column stops the job before it starts."""
    return require_columns(read_table(spark, folder, name), [c for c, _ in TABLE_SCHEMAS[name]], name)


def scenario_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario: arrivals, travel-time, departure, arrival and route-length statistics."""
    return scenario.scenario_metrics(
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "shelter_edges"),
        _t(spark, folder, "demand_states"),
        _t(spark, folder, "shelter_policies"),
    )


def terminal_links(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned set of shelter edge ids."""
    return arrivals.terminal_links(_t(spark, folder, "shelter_edges"))


def vehicle_last_link(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: last link and whether it is a shelter edge."""
    return arrivals.vehicle_last_link(
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "shelter_edges"),
    )


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrived vehicle: departure, arrival, travel time and route length."""
    return arrivals.vehicle_trips(
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "shelter_edges"),
    )


def arrived_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of each vehicle whose route ends at a shelter edge."""
    return arrivals.keep_arrived(
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "shelter_edges"),
    )


def _traj_inputs(spark: SparkSession, folder: str):
    return (
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "shelter_edges"),
    )


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every simulation output file with its key and status."""
    from .operators import runs

    return runs.run_manifest(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"))


def rerun_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Counted against superseded run for scenarios simulated more than once."""
    from .operators import runs

    return runs.rerun_consistency(*_traj_inputs(spark, folder))


def retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario, rows and vehicles kept by the arrived filter."""
    return scenario.retention_report(*_traj_inputs(spark, folder))


def approx_travel_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario, approximate travel-time quantiles of arrived vehicles."""
    return scenario.approx_travel_time_quantiles(*_traj_inputs(spark, folder))


def scenario_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first scenarios in key order with their core metrics."""
    return scenario.scenario_preview(scenario_metrics(spark, folder), n)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How complete the scenario metrics are."""
    from .operators import runs

    return runs.coverage_report(
        _t(spark, folder, "trajectories"),
        _t(spark, folder, "trajectory_files"),
        _t(spark, folder, "demand_states"),
        _t(spark, folder, "shelter_policies"),
    )


def sort_scenario_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each scenario's rows with their route-order position."""
    from .operators import route_order

    return route_order.sort_scenario_runs(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"))


def _features():
    from .operators import features

    return features


def policy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Policy columns renamed with a policy_ prefix."""
    return _features().policy_features(_t(spark, folder, "shelter_policies"))


def policy_share_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy: shelter shares, their entropy and largest share."""
    return _features().policy_share_stats(_t(spark, folder, "shelter_policies"))


def alloc_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario: planned vehicles per shelter, spread and zone load statistics."""
    return _features().alloc_features(_t(spark, folder, "zone_allocations"))


def allocation_vs_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Planned shelter shares against policy shares per scenario."""
    return _features().allocation_vs_policy(
        _t(spark, folder, "zone_allocations"), _t(spark, folder, "shelter_policies")
    )


def complete_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Planned vehicles per zone and shelter for every state and policy, dealt by the policy's shares where no plan exists."""
    from .operators import planning

    return planning.complete_allocations(
        _t(spark, folder, "demand_states"), _t(spark, folder, "shelter_policies"), _t(spark, folder, "zone_allocations")
    )


def distance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario: vehicles assigned and mean distance to the assigned shelter."""
    return _features().distance_features(
        _t(spark, folder, "zone_allocations"), _t(spark, folder, "zone_distances")
    )


def unmatched_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated zones lacking a full row of shelter distances."""
    return _features().unmatched_zones(
        _t(spark, folder, "zone_allocations"), _t(spark, folder, "zone_distances")
    )


def sector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: vehicles in each compass sector."""
    return _features().sector_totals(_t(spark, folder, "demand_states"))


def state_zone_alloc(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: vehicles per zone as compact training-table columns."""
    return _features().state_zone_alloc(_t(spark, folder, "demand_states"))


def policy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy: outcomes across simulated states."""
    from .plans import reports

    return reports.policy_summary(scenario_metrics(spark, folder))


def best_policy_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: the simulated policy with the shortest mean route."""
    from .plans import reports

    return reports.best_policy_per_state(scenario_metrics(spark, folder))


def tradeoff_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean assigned distance against route length and arrivals."""
    from .plans import reports

    return reports.tradeoff_table(
        scenario_metrics(spark, folder), _t(spark, folder, "zone_allocations"), _t(spark, folder, "zone_distances")
    )


def shelter_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario and shelter: vehicles reached against vehicles planned."""
    from .plans import reports

    return reports.shelter_arrivals(*_traj_inputs(spark, folder), _t(spark, folder, "zone_allocations"))


def _checkpointed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table, checkpointed for jobs that read it more than once.

    Ranking, splitting and pairing read the metrics several times (self-joins,
    range-partitioned positions); from a checkpoint each read is a scan of one
    row per scenario instead of another copy of the trajectory aggregation.
    """
    from .session import cut_lineage

    return cut_lineage(scenario_metrics(spark, folder))


def _eval(name: str, spark: SparkSession, folder: str) -> DataFrame:
    from .plans import evaluation

    return getattr(evaluation, name)(_checkpointed_metrics(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: RMSE, MAE, R², MAPE and WAPE of the state-mean stand-in prediction."""
    return _eval("regression_metrics", spark, folder)


def spearman_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: rank correlation of outcome and stand-in prediction, with p-value."""
    return _eval("spearman_rank", spark, folder)


def average_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and scenario: average ranks of outcome and stand-in prediction."""
    return _eval("average_rank", spark, folder)


def top_k_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and share: recall of the true top set by the stand-in prediction."""
    return _eval("top_k_recall", spark, folder)


def normalize_by_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and scenario: outcome and stand-in prediction scaled by the outcome range."""
    return _eval("normalize_by_actual", spark, folder)


def top_fraction(spark: SparkSession, folder: str, target: str = "links_mean", ratio: float = 0.1) -> DataFrame:
    """The scenarios with the largest values of a target, as a share of all scenarios."""
    from .plans import evaluation

    return evaluation.top_fraction(_checkpointed_metrics(spark, folder), target, ratio)


def _planning(spark: SparkSession, folder: str):
    from .plans.training import PlanningInputs

    return PlanningInputs(
        states=_t(spark, folder, "demand_states"),
        policies=_t(spark, folder, "shelter_policies"),
        alloc=_t(spark, folder, "zone_allocations"),
        dist=_t(spark, folder, "zone_distances"),
    )


def _training(spark: SparkSession, folder: str, prefixes=None):
    """Labelled scenarios with features, checkpointed once: the split, the fits and the
    scoring each read it, and none of them should recompute the trajectory aggregation."""
    from .plans import training
    from .session import cut_lineage

    frame, cols = training.training_frame(
        scenario_metrics(spark, folder), _planning(spark, folder), prefixes or training.SURROGATE_PREFIXES
    )
    return cut_lineage(frame), cols


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario outcomes joined with policy, allocation, distance, state and matrix features."""
    from .plans import training

    return training.build_training_table(scenario_metrics(spark, folder), _planning(spark, folder))


def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered neural-surrogate inputs selected by prefix from the training table."""
    from .plans import training

    return training.model_input_matrix(build_training_table(spark, folder))


def align_features(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Planning features of every state x policy pair aligned to the input list of the saved
    model at path ``model``, or to the surrogate's own list."""
    from .models.surrogate import SurrogateBundle
    from .plans import training

    inp = _planning(spark, folder)
    grid = training.grid_features(inp)
    own = lambda: training.select_features(grid, training.MLP_PREFIXES)
    inputs = SurrogateBundle.load(spark, model).inputs if model else own()
    aligned, _missing = training.align_features(grid, inputs)
    return aligned


def holdout_split(spark: SparkSession, folder: str, test_size: float = 0.1, seed: int = 43) -> DataFrame:
    """Seeded train/test split of the labelled scenarios."""
    from .models import split
    from .plans import training

    return split.holdout_split(training.labelled(_checkpointed_metrics(spark, folder)), test_size, seed)


def train_valid_split(
    spark: SparkSession, folder: str, valid_size: float = 0.1, seed: int = 43, test_size: float = 0.1
) -> DataFrame:
    """The training scenarios, and which of them choose the neural surrogate's epoch."""
    from .models import split

    flags = holdout_split(spark, folder, test_size, seed)
    return split.train_valid_split(flags.where(~flags["is_test"]), valid_size, seed)


def assign_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 43) -> DataFrame:
    """Seeded folds over the training part of the hold-out split."""
    from .models import split

    flags = holdout_split(spark, folder, 0.1, seed)
    return split.assign_folds(flags.where(~flags["is_test"]), k, seed)


def feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Standardisation statistics of the allocation features."""
    from .models.scaler import scaler_stats

    a = _features().alloc_features(_t(spark, folder, "zone_allocations"))
    return scaler_stats(a, [c for c in a.columns if c not in ("state_id", "policy_id")])


def target_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Route-length targets of labelled scenarios on the ln(1 + y) scale."""
    from pyspark.sql import functions as F

    from .plans import training

    lab = training.labelled(scenario_metrics(spark, folder))
    return lab.select(
        "state_id", "policy_id",
        F.log1p("links_mean").alias("log_links_mean"),
        F.log1p("links_p90").alias("log_links_p90"),
    )


def mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Training-mean predictions of the fourteen outcomes on the test scenarios."""
    from .models import baselines
    from .operators.scenario import TARGETS
    from .plans import training

    frame = training.labelled(_checkpointed_metrics(spark, folder))
    return baselines.mean_baseline(frame, TARGETS, 0.2, 42)


def linear_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions of four outcomes on the test scenarios."""
    from .models import baselines
    from .plans import training

    frame, cols = _training(spark, folder)
    return baselines.linear_surrogate(frame, cols, training.LINEAR_TARGETS, 0.2, 42)


def _screen(name: str, spark: SparkSession, folder: str, **kw) -> DataFrame:
    from .plans import screening

    return getattr(screening, name)(_checkpointed_metrics(spark, folder), _planning(spark, folder), **kw)


def forest_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions of the fourteen outcomes on the test scenarios."""
    from .models import trees
    from .operators.scenario import TARGETS

    frame, cols = _training(spark, folder)
    return trees.forest_surrogate(frame, cols, TARGETS)


def boosted_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted predictions of the fourteen outcomes on the test scenarios."""
    from .models import trees
    from .operators.scenario import TARGETS

    frame, cols = _training(spark, folder)
    return trees.boosted_surrogate(frame, cols, TARGETS)


def mlp_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Neural route-length surrogate: test-scenario predictions (the fitted model is stored)."""
    return _screen("mlp_surrogate", spark, folder)


def mlp_training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch training and validation loss of the neural surrogate."""
    return _screen("mlp_training_history", spark, folder)


def cross_validate_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold validation of the neural surrogate."""
    return _screen("cross_validate_mlp", spark, folder)


def predict_surrogate(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Predicted route lengths for every state x policy pair.

    With ``model``, the path of a saved model, no trajectories are read.
    """
    from .plans import screening

    if model:
        return screening.predict_grid(None, _planning(spark, folder), model=model)
    return _screen("predict_grid", spark, folder)


def screen_policies(
    spark: SparkSession, folder: str, k: int = 5, target: str = "links_mean", model: str | None = None
) -> DataFrame:
    """Per state, the policies predicted to give the shortest routes, by the saved model at path ``model`` if given."""
    return _screen("screen_policies", spark, folder, k=k, target=target, model=model)


def screening_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per state the surrogate never saw, how close its preferred policy comes to the best simulated one."""
    return _screen("screening_backtest", spark, folder)


def parity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted route length per test scenario."""
    return _screen("parity_table", spark, folder)


def improvement_over_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE improvement of linear over mean and of neural over linear."""
    return _screen("improvement_over_baseline", spark, folder)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """R² and WAPE of mean, linear, forest and boosted surrogates."""
    return _screen("compare_models", spark, folder)


def ingest_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of counted, healthy runs keyed by scenario."""
    from .operators import ingest

    return ingest.ingest_trajectories(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"))


def _state_path(spark: SparkSession, folder: str, name: str) -> str:
    import hashlib

    from .session import checkpoint_dir

    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/state/{name}-{tag}"


def refresh_scenario_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored metrics table from the folder's current files and return it."""
    from .streaming.refresh import refresh_metrics, stored_metrics

    path = _state_path(spark, folder, "refresh")
    refresh_metrics(path, *_traj_inputs(spark, folder), _t(spark, folder, "demand_states"),
                    _t(spark, folder, "shelter_policies"))
    return stored_metrics(spark, path)


def stream_scenario_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the metrics stream over the folder's rows and manifest until caught up; return the table."""
    from .streaming.scenario_stream import run_metrics_stream, streamed_metrics

    path = _state_path(spark, folder, "stream")
    base = folder.rstrip("/")
    run_metrics_stream(
        spark,
        f"{base}/trajectories*.parquet",
        f"{base}/trajectory_files*.parquet",
        _t(spark, folder, "shelter_edges"),
        _t(spark, folder, "demand_states"),
        _t(spark, folder, "shelter_policies"),
        path,
        f"{path}/_checkpoint",
    )
    return streamed_metrics(spark, path)


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per input table and documented column: presence, rows, NULL cells and invalid ids."""
    from .operators import validation

    return validation.validate_inputs(spark, folder)


def state_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: sum, mean, sample std, max and min of every numeric demand column."""
    return _features().state_features(_t(spark, folder, "demand_states"), ["variant", "N_total", *ZONE_COLUMNS])


# ---------------------------------------------------------------- exports


def export_arrived_trajectories(spark: SparkSession, folder: str, out: str) -> None:
    """Write the rows of arrived vehicles, one folder per scenario, in route order."""
    from .operators.route_order import ROUTE_ORDER
    from .sources.sinks import write_runs

    write_runs(arrived_trajectories(spark, folder), out, order=ROUTE_ORDER)


def export_sorted_runs(spark: SparkSession, folder: str, out: str) -> None:
    """Write each scenario's rows in route order, one folder per scenario, with route positions."""
    from .sources.sinks import write_runs

    write_runs(sort_scenario_runs(spark, folder), out, order=["route_pos"])


def export_ingested(spark: SparkSession, folder: str, out: str, quarantine_out: str) -> None:
    """Write healthy counted runs partitioned by scenario (replacing only rewritten scenarios)
    and the failed runs with their reason."""
    from .operators import ingest

    ingest.ingest_to(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"), out, quarantine_out)


def export_scenario_metrics(spark: SparkSession, folder: str, out: str) -> None:
    """Write the metrics table, one row per scenario key."""
    from .sources.sinks import write_table

    write_table(scenario_metrics(spark, folder).orderBy("state_id", "policy_id"), out)


def clearance_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario: when a quarter, half, three quarters and 90% of the fleet had reached a shelter."""
    names = ("trajectories", "trajectory_files", "shelter_edges", "demand_states")
    return congestion.clearance_times(*[_t(spark, folder, n) for n in names])


def shelter_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario and shelter: vehicles beyond its capacity, and when it was full."""
    return congestion.shelter_overflow(*[_t(spark, folder, n) for n in ("trajectories", "trajectory_files", "shelter_edges")])


def policy_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy: the ten links where vehicles lose the most time."""
    return congestion.policy_bottlenecks(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"))


def peak_link_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per scenario and link: the most vehicles on it at one time, and when."""
    return congestion.peak_link_load(_t(spark, folder, "trajectories"), _t(spark, folder, "trajectory_files"))
