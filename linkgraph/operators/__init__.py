"""DataFrame-to-DataFrame operators: links, pairs, components, reports, quality, changes."""
