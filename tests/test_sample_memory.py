"""Test sort memory usage when sampling prices. All prices are synthetic."""

from gridlens.analysis.price_history import price_sample
from tests.compare import collect_sorted
from tests.metering import collect_stage_metrics


def prices(spark, num_rows):
    columns = (
        "1L AS area_id",
        "DATE '2024-01-01' + int(id % 300) AS day",
        "'spot' AS series",
        "1D AS price_eur_mwh",
    )
    return spark.range(num_rows, numPartitions=1).selectExpr("id", *columns)


def test_sampling_large_input_uses_bounded_memory_and_selects_lowest_hashes(spark):
    def measure_peak_memory(df):
        return max(
            stage.peakExecutionMemory()
            for stage in collect_stage_metrics(
                spark, lambda: price_sample(df).collect()
            )
        )

    large_df = prices(spark, 3_000_000)
    assert measure_peak_memory(large_df) < 1.2 * measure_peak_memory(
        prices(spark, 30_000)
    )
    expected_df = (
        large_df.selectExpr("id", "xxhash64(id, 0) AS ticket")
        .orderBy("ticket")
        .limit(100)
    )
    assert collect_sorted(price_sample(large_df), "id") == collect_sorted(
        expected_df, "id"
    )
