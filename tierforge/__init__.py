"""tierforge: a Spark-native loader for a bronze / silver / gold sales warehouse.

Raw extracts from an operational database and hand-kept sheets are landed as
bronze snapshots, conformed into keyed silver dimensions and facts, and kept
as gold tables by full refresh, type 1 and type 2 merges, period replacement
and high-water-mark appends, with a control log of every load.

Every operator is a DataFrame transformation; nothing leaves the JVM except
tiny metadata (schemas, per-partition counts) that is bounded by design.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
