"""flowsight: firewall flow-log analytics on Spark.

Parse raw firewall logs (in batch or as a stream) into a day-partitioned flow
store, then filter and export flows, profile every source address, rank sources,
destinations and ports, follow one source's daily activity, and flag likely
attackers by clustering the profiles.
"""

__version__ = "0.1.0"
