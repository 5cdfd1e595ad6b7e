SELECT url AS "URL", id AS "Id", upload_date AS "Upload_date", title AS "Title", description AS "Description",
       uploader AS "Uploader", uploader_id AS "Uploader_id", duration AS "Duration", view_count AS "View_count",
       like_count AS "Like_count", dislike_count AS "Dislike_count", comment_count AS "Comment_count",
       thumbnail AS "Thumbnail", subtitles AS "Subtitles", age_limit AS "Age_limit", categories AS "Categories",
       tags AS "Tags", is_live AS "Is_live", language AS "Language"
FROM videos
