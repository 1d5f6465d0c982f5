"""Run log analysis: compare engine performance across stages and run conditions."""
