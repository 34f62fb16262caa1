FROM band_evidence
