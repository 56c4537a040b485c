"""DataFrame operators: latest-state reduction, consolidation joins, GMV, type 2 history, ranks."""
