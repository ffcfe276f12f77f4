"""Writers: CSV, JSON snapshots, JDBC, and messages to a topic or a text folder."""
