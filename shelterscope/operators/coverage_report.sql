-- One row on how complete the scenario metrics are.
-- include: operators/scenario_metrics_cte.sql
done AS (SELECT 1)
SELECT (SELECT count_if(regexp_matches(src_file, 'simrun_(\d+)_(\d+)_trajectory\.csv$')) FROM trajectory_files) AS files_matched,
       count(*) AS grid_size,
       count(src_file) AS scenarios_counted,
       count_if(failed) AS scenarios_failed,
       count(*) - count(src_file) AS scenarios_absent
FROM metrics
