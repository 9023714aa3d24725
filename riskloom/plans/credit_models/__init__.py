"""Credit default models and behavioural segments: training, analysis, explanation and scoring."""
