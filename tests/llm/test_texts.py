import pyarrow as pa

from rosterlake.llm.texts import apply_text_udf


def test_worker_resets_to_system_memory_pool_after_each_batch(spark, configure):
    def report_and_switch_memory_pool(texts):
        backend = pa.default_memory_pool().backend_name
        pa.set_memory_pool(pa.mimalloc_memory_pool())
        return pa.array([backend] * len(texts))

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = (
        spark.range(0, 3, 1, 1)
        .select(apply_text_udf(report_and_switch_memory_pool, "string", "id"))
        .collect()
    )
    assert [backend for (backend,) in rows[1:]] == ["system", "system"]
