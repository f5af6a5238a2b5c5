"""mosaico: a Spark engine that consolidates the operational data of many
diagnostic-imaging sites into one analytics warehouse.

Layout:

* ``sources``   declared-schema readers for the clinic extracts, the JDBC
                key-range extractor and the paged helpdesk feed reader;
* ``functions`` column expressions (label decoding, time rendering, ...);
* ``operators`` reusable DataFrame operators: dimension lookups, load modes,
                audit-log lookups, blocked prefix scans, connected components;
* ``plans``     one module per warehouse table or report family;
* ``streaming`` incremental refresh of warehouse tables from landed extracts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
