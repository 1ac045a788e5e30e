-- The features of given_air under the scaler of the model in use.
WITH given_panel AS ${filled_panel}, given_scaler AS (FROM model_scalers WHERE model_name = 'current')
FROM ${panel_features}
