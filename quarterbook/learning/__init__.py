"""Models that infer missing filing data: statement codes, industries, peers and tag matches."""
