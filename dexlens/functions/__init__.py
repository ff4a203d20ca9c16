"""Column expressions shared by the operators: exact decimals, anchors, chain order, time parsing."""
