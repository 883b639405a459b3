SELECT 'health' AS dataset, unnest([
  'Date', 'Dietary Energy (kJ)', 'Resting Energy (kJ)', 'Active Energy (kJ)', 'Heart Rate [Max] (bpm)',
  'Heart Rate [Min] (bpm)', 'Walking + Running Distance (km)', 'Walking Speed (km/hr)', 'Apple Stand Hour (hours)'
]) AS header
UNION ALL
SELECT 'workouts', unnest([
  'Workout Type', 'Start', 'Duration', 'Active Energy (kcal)', 'Intensity (kcal/hr·kg)', 'Max. Heart Rate (bpm)',
  'Avg. Heart Rate (bpm)', 'Step Count', 'Distance (km)'
])
