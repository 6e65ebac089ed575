"""The warehouse model: one side-effect-free DataFrame transformation per table, composed in `warehouse`.

Layers: ods (sources, typed and deduplicated to current rows), dim (dimensions), dwd (cleaned detail), dws (daily
aggregates) and ads (dashboard tables).
"""
